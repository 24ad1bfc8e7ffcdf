"""Structured Streaming versions of the enrichment and call-log jobs.

Every job reads its table as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes to a table whose micro-batches
are idempotent: a sink either is Spark's exactly-once file sink, or writes
each micro-batch into its own ``epoch=<id>`` partition with dynamic
overwrite, so a batch replayed after a restart replaces itself. Tables that
keep one current row per key are read by taking the latest epoch (or the
largest value) per key.

Files may arrive in any order. A watermark would discard whatever is older than
it, so jobs whose result must not depend on that order remember every key they
have seen; this state grows with the distinct keys and is kept on disk by RocksDB.
Only the jobs that are defined by time, or whose input is promised to be in order,
bound their state by a watermark.

The job functions run the stream until the input available at start is
consumed (``availableNow``) and return the output table; run again with the
same folders, they resume where they stopped and add nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflight.functions.calls import is_failure, is_success, latency_ms, micros_between
from inflight.functions.service import md5_lookup
from inflight.functions.urls import url_is_valid, url_key
from inflight.operators.calls import call_concurrent
from inflight.operators.sinks import append_batch, is_directory, read_output
from inflight.plans.common import call_tasks, endpoints_table, source_tag
from inflight.plans.requests import url_key_sql
from inflight.session import table_path
from inflight.sources.tables import SCHEMAS, read_table, table_file

STREAM_ENRICH_SQL = """
SELECT DISTINCT request_id, ingested_at, md5(url) AS result FROM requests
"""

STREAM_LATE_SQL = """
SELECT DISTINCT request_id,
       CASE WHEN submitted_at IS NULL THEN 'no_event_time' ELSE 'late' END AS reason,
       (epoch_us(ingested_at) - epoch_us(submitted_at)) / 1e6 AS lag_s
FROM requests
WHERE submitted_at IS NULL OR epoch_us(ingested_at) - epoch_us(submitted_at) > 3600::BIGINT * 1000000
"""

STREAM_CALL_METRICS_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
w AS (SELECT *, epoch_us(started_at) // 60000000 * 60000000 AS ws FROM c)
SELECT endpoint_id, make_timestamptz(ws) AS window_start, count(*) AS n_calls,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 200 AND 299) AS n_failed,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0) AS max_latency_ms
FROM w WHERE epoch_us(logged_at) <= ws + 60000000 + 600000000
GROUP BY endpoint_id, ws
"""

STREAM_LONGEST_CALL_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT endpoint_id, count(*) AS n_calls, count(finished_at) AS n_finished,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0) AS longest_ms
FROM c GROUP BY endpoint_id
"""

STREAM_CACHE_UPSERT_SQL = f"""
WITH c AS (SELECT {url_key_sql('url')} AS url_key, call_id, response, finished_at
           FROM (SELECT DISTINCT * FROM call_log)
           WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299)
SELECT url_key, b.c AS call_id, b.r AS result, b.f AS fetched_at
FROM (SELECT url_key, arg_max({{'c': call_id, 'r': response, 'f': finished_at}}, (finished_at, call_id)) AS b
      FROM c WHERE url_key IS NOT NULL GROUP BY url_key)
"""

STREAM_UNANSWERED_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint_id, ingested_at + INTERVAL 24 HOUR AS due_at
           FROM requests WHERE url IS NOT NULL)
SELECT * FROM r
WHERE due_at <= (SELECT max(logged_at) FROM call_log)
  AND NOT EXISTS (SELECT 1 FROM call_log c
                  WHERE c.request_id = r.request_id AND c.finished_at IS NOT NULL
                    AND c.status BETWEEN 200 AND 299 AND c.logged_at <= r.due_at)
"""


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Bytes of files that a micro-batch reads at most, unless one file is larger.
BATCH_BYTES = 1 << 30
# The same where later micro-batches profit from the answers of earlier ones.
LEARNING_BATCH_BYTES = 1 << 29


def read_stream(spark: SparkSession, base_dir: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema, about ``batch_bytes`` per micro-batch.

    Every micro-batch commits all partitions of the state and reports on each of them to the
    driver, however few rows it has. So a backlog of many small files is read in few micro-batches.

    The table is a folder of Parquet files, which new files extend, or a
    single file, which is then picked out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
    path = table_file(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _folders(spark: SparkSession, job: str, base_dir: str, root: str | None) -> tuple[str, str]:
    base = root or table_path(spark, f"streams/{job}/{source_tag(base_dir)}")
    return f"{base}/output", f"{base}/checkpoint"


def _run(writer) -> None:
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)
    if query.exception() is not None:
        raise query.exception()


def _without_redeliveries(df: DataFrame, key: str, time_col: str, delay: str) -> DataFrame:
    """Drop rows repeating ``key`` within ``delay`` of event time (bounded state).

    Rows that arrive more than ``delay`` behind the latest are dropped too.
    """
    return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([key])


def _latest_per_key(stored: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Rows of the highest epoch per key from an epoch-partitioned table."""
    best = F.max(F.struct(F.col("epoch").cast("long").alias("__e"), *[F.col(c) for c in cols]))
    return stored.groupBy(*keys).agg(best.alias("__b")).select(
        *keys, *[F.col(f"__b.{c}").alias(c) for c in cols]
    )


def stream_enrich_requests(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    redelivery_window: str = "3 days",
    root: str | None = None,
) -> DataFrame:
    """Enrich requests as they arrive; redelivered rows are dropped, results
    are appended to a file table with exactly-once output.

    Requests must arrive in the order of ``ingested_at``, give or take
    ``redelivery_window``: that bounds the ids to remember."""
    output, checkpoint = _folders(spark, "enrich_requests", base_dir, root)
    requests = read_stream(spark, base_dir, "requests").select("request_id", "ingested_at", "url")
    fresh = _without_redeliveries(requests, "request_id", "ingested_at", redelivery_window)
    called = call_concurrent(fresh.repartition(call_tasks(spark, n_tasks)), service, "url", "result", "string", max_workers)
    answers = called.select("request_id", "ingested_at", "result")
    _run(
        answers.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return read_output(spark, output, answers.schema)


def stream_late_requests(
    spark: SparkSession,
    base_dir: str,
    max_lag_s: int = 3600,
    root: str | None = None,
) -> DataFrame:
    """Route late requests (or those without a submit time) to a side table.

    Each micro-batch is written once, split by ``route`` into the main and
    side tables, so every request lands in exactly one of them. Returns the
    side table.
    """
    output, checkpoint = _folders(spark, "late_requests", base_dir, root)
    fresh = read_stream(spark, base_dir, "requests").dropDuplicates(["request_id"])
    lag_s = micros_between("submitted_at", "ingested_at") / F.lit(1e6)
    routed = fresh.withColumn(
        "reason",
        F.when(F.col("submitted_at").isNull(), F.lit("no_event_time")).when(
            lag_s > F.lit(float(max_lag_s)), F.lit("late")
        ),
    ).withColumn("lag_s", lag_s)

    def write(batch: DataFrame, epoch: int) -> None:
        out = batch.withColumn("route", F.when(F.col("reason").isNull(), "main").otherwise("side"))
        (
            out.withColumn("epoch", F.lit(str(epoch)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("route", "epoch")
            .parquet(output)
        )

    _run(routed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    side = read_output(spark, output, "request_id bigint, reason string, lag_s double, route string").filter(F.col("route") == "side")
    return side.select("request_id", "reason", F.when(F.col("reason") == "late", F.col("lag_s")).alias("lag_s"))


def stream_call_metrics(
    spark: SparkSession,
    base_dir: str,
    lateness: str = "10 minutes",
    root: str | None = None,
    output_mode: str = "update",
) -> DataFrame:
    """Per endpoint and one-minute window of call starts: calls, failures and
    slowest call, counting only calls logged within ``lateness`` of the
    window's end.

    The watermark on the start time keeps windows open for ``lateness``
    after their end, counted from their first call, and then drops their state. In ``update`` mode windows
    are written as they change and the current table takes each window's
    latest version, so a bounded input yields every window. In ``append``
    mode each window is written once, when the watermark closes it; windows
    still open when the input ends are not written yet.
    """
    output, checkpoint = _folders(spark, "call_metrics", base_dir, root)
    calls = read_stream(spark, base_dir, "call_log").select(
        "call_id", "endpoint_id", "started_at", "finished_at", "status", "logged_at"
    )
    fresh = _without_redeliveries(calls, "call_id", "started_at", f"{lateness} 1 minute")
    windowed = fresh.withColumn("w", F.window("started_at", "1 minute")).filter(
        F.col("logged_at") <= F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    )
    agg = windowed.groupBy("endpoint_id", "w").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(is_failure().cast("long")).alias("n_failed"),
        F.max(latency_ms()).alias("max_latency_ms"),
    ).select("endpoint_id", F.col("w.start").alias("window_start"), "n_calls", "n_failed", "max_latency_ms")

    def write(batch: DataFrame, epoch: int) -> None:
        append_batch(batch, output, "epoch", epoch)

    _run(agg.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint))
    stored = read_output(spark, output, agg.schema.add("epoch", "string"))
    return _latest_per_key(stored, ["endpoint_id", "window_start"], ["n_calls", "n_failed", "max_latency_ms"])


def stream_longest_call(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
) -> DataFrame:
    """Running calls, finished calls and longest call per endpoint.

    A streaming aggregation keeps one state row per endpoint; every
    micro-batch writes the endpoints it changed, and the current table takes
    each endpoint's latest row.
    """
    output, checkpoint = _folders(spark, "longest_call", base_dir, root)
    calls = read_stream(spark, base_dir, "call_log").select("call_id", "endpoint_id", "started_at", "finished_at")
    fresh = calls.dropDuplicates(["call_id"])
    agg = fresh.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("finished_at").alias("n_finished"),
        F.max(latency_ms()).alias("longest_ms"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        append_batch(batch, output, "epoch", epoch)

    _run(agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    stored = read_output(spark, output, agg.schema.add("epoch", "string"))
    return _latest_per_key(stored, ["endpoint_id"], ["n_calls", "n_finished", "longest_ms"])


def stream_cache_upsert(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
) -> DataFrame:
    """Keep a result cache current from the streaming call log, by url key.

    Each micro-batch stores its best successful call per url key (latest
    finish, then larger call_id) in its own epoch partition; replaying a
    batch rewrites that partition. The cache's current row per key is the
    maximum over all epochs, so late or out-of-order calls never replace a
    newer answer, and copies of a call change nothing.
    """
    output, checkpoint = _folders(spark, "cache_upsert", base_dir, root)
    calls = read_stream(spark, base_dir, "call_log")
    ok = calls.filter(is_success() & url_is_valid("url")).withColumn("url_key", url_key("url"))

    def write(batch: DataFrame, epoch: int) -> None:
        best = batch.groupBy("url_key").agg(
            F.max(F.struct("finished_at", "call_id", "response")).alias("__b")
        ).select(
            "url_key",
            F.col("__b.call_id").alias("call_id"),
            F.col("__b.response").alias("result"),
            F.col("__b.finished_at").alias("fetched_at"),
        )
        append_batch(best, output, "epoch", epoch)

    _run(ok.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    stored = read_output(spark, output, "url_key string, call_id bigint, result string, fetched_at timestamp")
    return stored.groupBy("url_key").agg(
        F.max(F.struct("fetched_at", "call_id", "result")).alias("__b")
    ).select(
        "url_key",
        F.col("__b.call_id").alias("call_id"),
        F.col("__b.result").alias("result"),
        F.col("__b.fetched_at").alias("fetched_at"),
    )


def stream_enrich_cached(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Enrich streaming requests from the cache, calling the service on misses
    and writing every new answer back to the cache for later batches.

    Per micro-batch: match each request with the latest fresh cache row
    (the stored cache plus answers written by earlier batches), answer hits
    from it, call each miss once, and write the requests with ``result`` and
    ``from_cache``, then the new cache rows, into the batch's epoch partition.
    """
    from inflight.plans.cache import fresh_matches

    output, checkpoint = _folders(spark, "enrich_cached", base_dir, root)
    answers_path = f"{output}/answers"
    learned_path = f"{output}/learned_cache"
    requests = read_stream(spark, base_dir, "requests", LEARNING_BATCH_BYTES).select(
        "request_id", "endpoint_id", "ingested_at", "url"
    )
    fresh = requests.dropDuplicates(["request_id"])
    stored_cache = read_table(spark, base_dir, "result_cache").select("url", "endpoint_id", "status", "result", "fetched_at")
    ttl = endpoints_table(spark, base_dir, "endpoint_id", "cache_ttl_s")

    def write(batch: DataFrame, epoch: int) -> None:
        schema = "url string, endpoint_id int, status int, result string, fetched_at timestamp, epoch string"
        learned = read_output(spark, learned_path, schema).filter(F.col("epoch").cast("long") < epoch)
        cache = stored_cache.unionByName(learned.select(*stored_cache.columns))
        # The match reads its requests several times; the stream's state must change only once.
        batch = batch.persist()
        try:
            matched = fresh_matches(batch, cache, ttl, only_request_keys=True).select(*batch.columns, "hit", "cached_result")
            miss_url = F.when(~F.col("hit"), F.col("url"))
            called = call_concurrent(matched.repartition(call_tasks(spark, n_tasks)), service, miss_url, "called", "string", max_workers)
            result = F.when(F.col("hit"), F.col("cached_result")).otherwise(F.col("called"))
            answered = called.select(*batch.columns, result.alias("result"), F.col("hit").alias("from_cache"))
            append_batch(answered, answers_path, "epoch", epoch)
        finally:
            batch.unpersist()
        # Taken from the stored answers, so that no call is made again.
        new_rows = read_output(spark, answers_path, answered.schema.add("epoch", "string")).filter(
            (F.col("epoch") == str(epoch)) & ~F.col("from_cache") & F.col("url").isNotNull()
        ).select(
            "url",
            "endpoint_id",
            F.lit(200).alias("status"),
            "result",
            F.col("ingested_at").alias("fetched_at"),
        )
        append_batch(new_rows, learned_path, "epoch", epoch)

    _run(fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    stored = read_output(spark, answers_path, "request_id bigint, result string, from_cache boolean, epoch string")
    latest = Window.partitionBy("request_id").orderBy(F.col("epoch").cast("long").desc())
    return (
        stored.withColumn("__n", F.row_number().over(latest))
        .filter(F.col("__n") == 1)
        .select("request_id", "result", "from_cache")
    )


def stream_unanswered_requests(
    spark: SparkSession,
    base_dir: str,
    allowed: str = "24 hours",
    bucket_s: int = 86_400,
    root: str | None = None,
) -> DataFrame:
    """Raise an alert for each request without a successful answer in the log ``allowed`` after its arrival.

    Requests and calls are read as two streams and meet in one state per request: when
    its answer is due and when its first success was logged. The log's own time, the
    latest ``logged_at`` so far, is the clock. Every micro-batch stores the states that it
    changed, in buckets of ``bucket_s`` seconds by due time. It then looks only at the
    buckets that the clock has passed since the last one, and at its own requests that were
    overdue before they came.

    An alert is written once and a later success doesn't withdraw it. Only if the log
    brings an answer late that it had received in time, the alert was wrong; such alerts
    stay in the stored table and are left out of the result, which therefore is the same
    for any order of files. Replaying a micro-batch rewrites its own rows.
    """
    output, checkpoint = _folders(spark, "unanswered_requests", base_dir, root)
    requests = read_stream(spark, base_dir, "requests").where("url IS NOT NULL").select(
        "request_id", "endpoint_id", (F.col("ingested_at") + F.expr(f"INTERVAL {allowed}")).alias("due_at")
    )
    calls = read_stream(spark, base_dir, "call_log").select(
        "request_id", F.when(is_success(), F.col("logged_at")).alias("answered_at"), "logged_at"
    )
    states = requests.unionByName(calls, allowMissingColumns=True).groupBy("request_id").agg(
        F.max("endpoint_id").alias("endpoint_id"), F.min("due_at").alias("due_at"),
        F.min("answered_at").alias("answered_at"), F.max("logged_at").alias("logged_at"),
    )
    state = "request_id bigint, endpoint_id int, due_at timestamp, answered_at timestamp, logged_at timestamp, bucket bigint, epoch string"
    alert = "request_id bigint, endpoint_id int, due_at timestamp, epoch string"
    in_time = F.col("answered_at").isNotNull() & (F.col("answered_at") <= F.col("due_at"))

    due = F.unix_micros("due_at")

    def write(batch: DataFrame, epoch: int) -> None:
        placed = batch.withColumns({"bucket": F.floor(F.unix_seconds("due_at") / bucket_s), "epoch": F.lit(str(epoch))})
        (
            placed.repartition("bucket", F.pmod("request_id", F.lit(8)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch", "bucket").parquet(f"{output}/states")
        )
        stored = read_output(spark, f"{output}/states", state)
        changed = stored.where(F.col("epoch") == str(epoch))
        append_batch(changed.agg(F.max(F.unix_micros("logged_at")).alias("now")), f"{output}/clock", "epoch", epoch)
        clock = read_output(spark, f"{output}/clock", "now bigint, epoch string")
        earlier, now = F.col("epoch").cast("long") < epoch, F.col("epoch").cast("long") <= epoch
        before, after = clock.agg(F.max(F.when(earlier, F.col("now"))), F.max(F.when(now, F.col("now")))).first()
        if after is None:
            return
        passed = stored.where(now & (F.col("bucket") <= after // 1_000_000 // bucket_s) & (due <= after))
        if before is not None:
            passed = passed.where((F.col("bucket") >= before // 1_000_000 // bucket_s) & (due > before))
        current = passed.groupBy("request_id").agg(
            F.max("endpoint_id").alias("endpoint_id"), F.min("due_at").alias("due_at"), F.min("answered_at").alias("answered_at")
        )
        overdue = changed.where(due <= F.lit(before).cast("long"))
        raised = read_output(spark, f"{output}/alerts", alert).where(earlier)
        late = overdue.where(~in_time).join(raised, "request_id", "left_anti")
        columns = ["request_id", "endpoint_id", "due_at"]
        append_batch(current.where(~in_time).select(columns).unionByName(late.select(columns)), f"{output}/alerts", "epoch", epoch)
        append_batch(overdue.where(in_time).select("request_id"), f"{output}/answered", "epoch", epoch)

    _run(states.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    answered = read_output(spark, f"{output}/answered", "request_id bigint, epoch string")
    return read_output(spark, f"{output}/alerts", alert).join(answered, "request_id", "left_anti").drop("epoch")
