"""Enrichment jobs: attach a service's answer to every request.

Every job takes the service as a plain Python function (``service``); the
default is a deterministic stand-in that answers with the MD5 of the URL, so
results can be checked exactly. Requests are de-duplicated by request_id
(repeated rows are redeliveries), spread over tasks, and called with many
calls in flight per task unless the job is the one-call-at-a-time baseline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflight.functions.calls import distinct_by, is_success, micros_between, utc_date
from inflight.functions.service import CallFailed, flaky_lookup, md5_lookup, nominal_duration, slow
from inflight.functions.urls import url_is_valid, url_key
from inflight.operators.balance import balanced_groups
from inflight.operators.calls import (
    call_concurrent,
    call_groups,
    call_keyed,
    call_per_row,
    call_timed,
)
from inflight.operators.limits import call_with_service_limits
from inflight.operators.groups import (
    assign_groups,
    pack_groups,
    spread,
    spread_distinct,
    spread_exact,
    task_sizes,
)
from inflight.operators.sinks import append_batch, materialize, path_exists, read_output, write_partitioned
from inflight.plans.common import (
    call_tasks,
    spread_requests,
    distinct_calls,
    distinct_requests,
    endpoints_table,
    source_tag,
)
from inflight.session import ensure_workspace, new_table_path, table_path
from inflight.plans.requests import NORMALIZE_REQUEST_URLS_SQL
from inflight.sources.tables import id_range, read_table

DEFAULT_TASKS = 8

# DuckDB SQL stating each job's result with the MD5 stand-in service.
ENRICH_SQL = """
SELECT DISTINCT request_id, url, md5(url) AS result FROM requests
"""

LONGEST_CALL_SQL = """
SELECT max(3 + request_id % 3)::INT AS longest_time FROM requests
"""

FILTER_THEN_ENRICH_SQL = """
SELECT DISTINCT r.request_id, r.url, md5(r.url) AS result
FROM requests r JOIN endpoints e ON e.endpoint_id = r.endpoint_id
WHERE e.name = 'geo_resolve'
"""

PREVIEW_SQL = """
SELECT request_id, url, md5(url) AS result
FROM (SELECT DISTINCT request_id, url FROM requests) ORDER BY request_id LIMIT 20
"""

VALIDATE_SQL = f"""
WITH k AS ({NORMALIZE_REQUEST_URLS_SQL}),
r AS (SELECT DISTINCT request_id, endpoint_id FROM requests)
SELECT k.request_id,
       (k.url IS NOT NULL AND k.url_key IS NOT NULL AND e.endpoint_id IS NOT NULL) AS valid,
       CASE WHEN k.url IS NULL THEN 'null_url' WHEN k.url_key IS NULL THEN 'bad_url'
            WHEN e.endpoint_id IS NULL THEN 'unknown_endpoint' END AS reason
FROM k JOIN r ON r.request_id = k.request_id
LEFT JOIN endpoints e ON e.endpoint_id = r.endpoint_id
"""

DEDUP_BY_KEY_SQL = f"""
WITH k AS ({NORMALIZE_REQUEST_URLS_SQL})
SELECT request_id, url_key, md5(url_key) AS result FROM k WHERE url_key IS NOT NULL
"""

DAILY_SQL = """
SELECT DISTINCT request_id, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, url,
       md5(url) AS result
FROM requests
"""

RESUME_SQL = """
WITH r AS (SELECT DISTINCT request_id, url FROM requests),
c AS (SELECT DISTINCT * FROM call_log),
ok AS (SELECT request_id, arg_max({'r': response}, (started_at, call_id)).r AS response, true AS found
       FROM c WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299 GROUP BY request_id)
SELECT r.request_id,
       CASE WHEN ok.found THEN ok.response ELSE md5(r.url) END AS result,
       CASE WHEN ok.found THEN 'log' WHEN r.url IS NOT NULL THEN 'call' ELSE 'none' END AS source
FROM r LEFT JOIN ok ON ok.request_id = r.request_id
"""

RETRY_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint_id, url FROM requests WHERE url IS NOT NULL),
a AS (SELECT r.request_id, r.url, coalesce(e.max_attempts, 1) AS m,
             greatest(1, r.request_id % 7 - 2) AS first_ok
      FROM r LEFT JOIN endpoints e ON e.endpoint_id = r.endpoint_id)
SELECT request_id, least(first_ok, m)::INT AS attempts, first_ok <= m AS succeeded,
       CASE WHEN first_ok <= m THEN md5(url) END AS result
FROM a
"""

EXECUTION_GROUPS_SQL = """
SELECT ((row_number() OVER (ORDER BY url, request_id) - 1) % 5)::INT AS group_id, request_id,
       md5(url) AS result
FROM (SELECT DISTINCT request_id, url FROM requests WHERE url IS NOT NULL)
"""

ID_RANGE_SQL = """
SELECT i::INT AS row_id FROM range(1, (SELECT count(DISTINCT request_id) FROM requests) + 1) t(i)
"""

SPREAD_SQL = """
WITH n AS (SELECT count(*) AS total FROM requests)
SELECT total // 8 + 1 AS n_rows, total % 8 AS n_tasks FROM n WHERE total % 8 > 0
UNION ALL
SELECT total // 8 AS n_rows, 8 - total % 8 AS n_tasks FROM n
"""

ENDPOINT_LIMITS_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint_id, url FROM requests)
SELECT r.request_id, r.endpoint_id,
       CASE WHEN r.url IS NOT NULL AND e.endpoint_id IS NOT NULL THEN md5(r.url) END AS result,
       (r.url IS NOT NULL AND e.endpoint_id IS NOT NULL) AS called
FROM r LEFT JOIN endpoints e ON e.endpoint_id = r.endpoint_id
"""


def enrich_concurrent(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Call ``service(url)`` for every request with many calls in flight per task.

    Writes ``request_id, url, result`` once to ``output_path`` (a fresh table
    in the workspace by default) and returns the stored table, so reading the
    result makes no further calls.
    """
    work = spread_requests(spark, base_dir, n_tasks, "url")
    called = call_concurrent(work, service, "url", "result", "string", max_workers)
    return materialize(called, output_path or new_table_path(spark, "enriched"))


def enrich_per_row(
    spark: SparkSession, base_dir: str, service: Callable[[str], str] = md5_lookup, n_tasks: int | None = None
) -> DataFrame:
    """Baseline: ``service(url)`` for every request, one call at a time in each of ``n_tasks`` tasks."""
    work = spread_requests(spark, base_dir, n_tasks, "url")
    return call_per_row(work, service, "url", "result", "string")


def longest_call_job(
    spark: SparkSession,
    base_dir: str,
    duration: Callable[[int], int] = nominal_duration,
    n_tasks: int | None = None,
) -> DataFrame:
    """Call ``duration(request_id)`` per request, one at a time in each of
    ``n_tasks`` tasks, and report the longest single call as ``longest_time``."""
    work = spread_requests(spark, base_dir, n_tasks)
    timed = call_per_row(work, duration, "request_id", "run_time", "int")
    return timed.agg(F.max("run_time").alias("longest_time"))


def call_keyed_job(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Each request's answer packed with the URL it answers: ``call struct<request, result>``."""
    work = spread_requests(spark, base_dir, n_tasks, "url")
    return call_keyed(work, service, "url", "call", "string", max_workers).select("request_id", "call")


def call_timed_job(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] | None = None,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Each request's answer and the call's own elapsed seconds on the executor.

    The default service waits 10 ms and then answers with the URL's MD5.
    """
    fn = service or slow(md5_lookup, 0.010)
    work = spread_requests(spark, base_dir, n_tasks, "url")
    return call_timed(work, fn, "url", "result", "string", "elapsed_s", max_workers).select(
        "request_id", "result", "elapsed_s"
    )


def filter_then_enrich(
    spark: SparkSession,
    base_dir: str,
    endpoint_name: str = "geo_resolve",
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Enrich only the requests for the endpoint called ``endpoint_name``.

    The endpoint's id is looked up first (names are unique, so this is one
    value) and applied as a literal filter, which reaches the Parquet scan as
    a pushed filter; rows outside the filter are never read into the calls.
    """
    ids = [
        r.endpoint_id
        for r in read_table(spark, base_dir, "endpoints")
        .filter(F.col("name") == endpoint_name)
        .select("endpoint_id")
        .distinct()
        .collect()
    ]
    requests = read_table(spark, base_dir, "requests").filter(
        F.col("endpoint_id").isin(ids) if ids else F.lit(False)
    )
    work = spread_distinct(requests.select("request_id", "url"), call_tasks(spark, n_tasks), "request_id")
    return call_concurrent(work, service, "url", "result", "string", max_workers)


def preview_enrichment(
    spark: SparkSession,
    base_dir: str,
    k: int = 20,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
) -> DataFrame:
    """Dry run on the ``k`` smallest request ids, making at most ``k`` calls.

    The ids are chosen first, from the id column alone, as a sorted limit that
    keeps ``k`` ids per partition; only their rows are then read in full.
    """
    rows = read_table(spark, base_dir, "requests").select("request_id", "url")
    first = rows.select("request_id").distinct().orderBy("request_id").limit(k)
    chosen = distinct_by(rows.join(first, "request_id", "left_semi"), "request_id")
    return call_concurrent(chosen.coalesce(1), service, "url", "result", "string", max_workers)


def validate_requests(
    spark: SparkSession, base_dir: str, output_path: str | None = None
) -> DataFrame:
    """Split raw requests into a work table and a quarantine table with a reason.

    Rules, first failure wins: ``null_url``, ``bad_url`` (no url key),
    ``unknown_endpoint`` (null or not in the catalogue). Both tables are
    written in one pass, as partitions ``verdict=valid`` (the work table) and
    ``verdict=quarantine`` of ``output_path``. Returns
    ``request_id, valid, reason`` read back from both.
    """
    requests = distinct_by(read_table(spark, base_dir, "requests"), "request_id")
    known = endpoints_table(spark, base_dir, "endpoint_id").withColumn("__known", F.lit(True))
    checked = requests.join(known, "endpoint_id", "left").withColumn(
        "reason",
        F.when(F.col("url").isNull(), F.lit("null_url"))
        .when(url_key("url").isNull(), F.lit("bad_url"))
        .when(F.col("__known").isNull(), F.lit("unknown_endpoint")),
    )
    out = checked.drop("__known").withColumn(
        "verdict", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    path = output_path or new_table_path(spark, "validated")
    out.write.mode("overwrite").partitionBy("verdict").parquet(path)
    stored = spark.read.schema(out.schema).parquet(path)
    return stored.select(
        "request_id", (F.col("verdict") == "valid").alias("valid"), "reason"
    )


def dedup_calls_by_url(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Call once per distinct url key and fan the answer out to every request.

    The distinct keys are found with a partially aggregated ``distinct``
    (a hot key collapses to one row per map task before the shuffle), called
    and stored once; the fan-out is an equi-join on the key, where adaptive
    execution splits a hot key's partition (skew join) or broadcasts the key
    table when its measured size allows. The keyed requests are checkpointed
    once, so both uses read them instead of de-duplicating twice.
    """
    ensure_workspace(spark)
    keyed = (
        distinct_requests(spark, base_dir, "url")
        .filter(url_is_valid("url"))
        .select("request_id", url_key("url").alias("url_key"))
        .checkpoint()
    )
    keys = spread(keyed.select("url_key").distinct(), call_tasks(spark, n_tasks))
    answers = materialize(
        call_concurrent(keys, service, "url_key", "result", "string", max_workers),
        new_table_path(spark, "key_answers"),
    )
    return keyed.join(answers, "url_key").select("request_id", "url_key", "result")


def enrich_daily_partitions(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Enrich requests into a table partitioned by UTC ingestion date.

    A rerun replaces exactly the dates in its input (dynamic partition
    overwrite) and keeps other dates; the returned DataFrame reads the stored
    table, so it makes no calls. Each task gets a range of dates and ids, so it
    writes few files; copies of a request fall into the same range and are
    dropped there.
    """
    requests = read_table(spark, base_dir, "requests").select(
        "request_id", utc_date("ingested_at").alias("ingest_date"), "url"
    )
    key = ["ingest_date", "request_id"]
    work = requests.repartitionByRange(call_tasks(spark, n_tasks), *key).dropDuplicates(key)
    called = call_concurrent(work, service, "url", "result", "string", max_workers)
    path = output_path or table_path(spark, f"daily_enrichment/{source_tag(base_dir)}")
    stored = write_partitioned(called, path, ["ingest_date"])
    return stored.select("request_id", "ingest_date", "url", "result")


def resume_enrichment(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
    n_chunks: int = 4,
    store_path: str | None = None,
) -> DataFrame:
    """Finish an interrupted enrichment without repeating answered calls.

    Requests with a successful call in the log reuse its latest response
    (source ``log``). The rest, when they have a URL and no answer in the
    store yet, are called in ``n_chunks`` slices; every slice is appended to
    the store as soon as it finishes, so a restart repeats at most the slice
    that was running (source ``call``). Null URLs give ``none``.
    """
    ensure_workspace(spark)
    requests = distinct_requests(spark, base_dir, "url")
    logged = (
        distinct_calls(
            spark, base_dir, "request_id", "started_at", "response", "status", "finished_at",
            where=is_success(),
        )
        .groupBy("request_id")
        .agg(F.max(F.struct("started_at", "call_id", "response")).alias("__latest"))
        .select("request_id", F.col("__latest.response").alias("__logged"), F.lit(True).alias("__in_log"))
    )
    store = store_path or table_path(spark, f"resumed_answers/{source_tag(base_dir)}")
    answers = "request_id bigint, result string, run_chunk string"
    todo = requests.filter(F.col("url").isNotNull()).join(logged, "request_id", "left_anti")
    if path_exists(spark, store):
        todo = todo.join(read_output(spark, store, answers).select("request_id"), "request_id", "left_anti")
    todo = todo.withColumn("__chunk", F.pmod(F.xxhash64("request_id"), F.lit(n_chunks))).checkpoint()
    for chunk in range(n_chunks):
        part = spread(todo.filter(F.col("__chunk") == chunk).drop("__chunk"), call_tasks(spark, n_tasks))
        called = call_concurrent(part, service, "url", "result", "string", max_workers)
        append_batch(called.select("request_id", "result"), store, "run_chunk", f"{chunk}-{_run_id()}")
    stored = distinct_by(
        read_output(spark, store, answers).select(
            "request_id", F.col("result").alias("__called"), F.lit(True).alias("__in_store")
        ),
        "request_id",
    )
    return (
        requests.join(logged, "request_id", "left")
        .join(stored, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("__in_log"), F.col("__logged")).otherwise(F.col("__called")).alias("result"),
            F.when(F.col("__in_log"), F.lit("log"))
            .when(F.col("__in_store") | F.col("url").isNotNull(), F.lit("call"))
            .otherwise(F.lit("none"))
            .alias("source"),
        )
    )


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex[:8]


def _attempt_call(fn: Callable) -> Callable:
    """Turn a service that raises :class:`CallFailed` into one returning (ok, result)."""

    def call(*args):
        try:
            return {"ok": True, "result": fn(*args)}
        except CallFailed:
            return {"ok": False, "result": None}

    return call


def retry_until_done(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[int, str, int], str] = flaky_lookup,
    max_workers: int = 100,
    n_tasks: int | None = None,
) -> DataFrame:
    """Call every request, then re-call only the failures, round after round.

    ``service(request_id, url, attempt)`` raises :class:`CallFailed` for a
    failed attempt. A request may make its endpoint's ``max_attempts``
    attempts (1 when the endpoint is null or unknown). Each round works on
    the still-pending requests only, checkpointed so the lineage stays short;
    rounds stop when none is left. Returns ``request_id, attempts,
    succeeded, result``.
    """
    ensure_workspace(spark)
    limits = endpoints_table(spark, base_dir, "endpoint_id", "max_attempts")
    pending = (
        distinct_requests(spark, base_dir, "endpoint_id", "url")
        .filter(F.col("url").isNotNull())
        .join(limits, "endpoint_id", "left")
        .select("request_id", "url", F.coalesce("max_attempts", F.lit(1)).alias("max_attempts"))
    )
    outcome_type = T.StructType(
        [T.StructField("ok", T.BooleanType()), T.StructField("result", T.StringType())]
    )
    rounds: list[DataFrame] = []
    attempt = 1
    while True:
        tried = call_concurrent(
            spread(pending, call_tasks(spark, n_tasks)),
            _attempt_call(service),
            ["request_id", "url", F.lit(attempt)],
            "__outcome",
            outcome_type,
            max_workers,
        ).select(
            "request_id",
            "url",
            "max_attempts",
            F.lit(attempt).alias("attempt"),
            F.col("__outcome.ok").alias("ok"),
            F.col("__outcome.result").alias("result"),
        ).checkpoint()
        rounds.append(tried.select("request_id", "attempt", "ok", "result"))
        pending = tried.filter(~F.col("ok") & (F.col("max_attempts") > attempt)).select(
            "request_id", "url", "max_attempts"
        )
        attempt += 1
        if pending.isEmpty():
            break
    history = rounds[0]
    for r in rounds[1:]:
        history = history.unionByName(r)
    return history.groupBy("request_id").agg(
        F.max("attempt").cast("int").alias("attempts"),
        F.max("ok").alias("succeeded"),
        F.max("result").alias("result"),
    )


def execution_groups_run(
    spark: SparkSession,
    base_dir: str,
    n: int = 5,
    service: Callable[[str], str] = md5_lookup,
    max_workers: int = 100,
) -> DataFrame:
    """Deal requests into ``n`` near-equal execution groups (by url, then
    request_id) and run each group's calls together in exactly one task."""
    rows = read_table(spark, base_dir, "requests").select("request_id", "url").filter(F.col("url").isNotNull())
    grouped = assign_groups(rows, n, ["url", "request_id"], distinct=True)
    called = call_groups(grouped, service, "url", "result", "string", "group_id", n, max_workers)
    return called.select("group_id", "request_id", "result")


def pack_execution_groups(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """One row per execution group holding its (ordinal, request_id, url) items in order."""
    rows = read_table(spark, base_dir, "requests").select("request_id", "url").filter(F.col("url").isNotNull())
    return pack_groups(rows, n, ["url", "request_id"], ["request_id", "url"], distinct=True)


def request_id_range(spark: SparkSession, base_dir: str, partitions: int = DEFAULT_TASKS) -> DataFrame:
    """Stand-in work table ``row_id`` 1..N, N the number of distinct requests."""
    n = distinct_requests(spark, base_dir).count()
    return id_range(spark, 1, n + 1, partitions)


def spread_rows(spark: SparkSession, base_dir: str, n: int = DEFAULT_TASKS) -> DataFrame:
    """Deal every request row (repeats included) over ``n`` tasks, sizes within one
    row of each other, and describe the result as ``(n_rows, n_tasks)`` per task size."""
    rows = read_table(spark, base_dir, "requests").select("request_id")
    sizes = task_sizes(spread_exact(rows, n)).groupBy("n_rows").agg(
        F.count(F.lit(1)).alias("n_tasks")
    )
    empty = sizes.agg((F.lit(n) - F.coalesce(F.sum("n_tasks"), F.lit(0))).alias("n_tasks")).select(
        F.lit(0).cast("long").alias("n_rows"), "n_tasks"
    )
    return sizes.unionByName(empty.filter(F.col("n_tasks") > 0))


def enrich_with_endpoint_limits(
    spark: SparkSession,
    base_dir: str,
    service: Callable[[str], str] = md5_lookup,
    rows_per_task: int = 2_000,
) -> DataFrame:
    """Enrich requests while every endpoint stays within its ``max_in_flight``
    and ``rate_limit_per_s``, across all tasks (see
    :mod:`inflight.operators.limits`). Requests with a null URL or an unknown
    endpoint make no call (``called`` false)."""
    limits = read_table(spark, base_dir, "endpoints").select(
        "endpoint_id", "max_in_flight", "rate_limit_per_s"
    )
    ensure_workspace(spark)
    # Read three times (per-service counts, called and skipped rows): de-duplicate once.
    work = distinct_requests(spark, base_dir, "endpoint_id", "url").checkpoint()
    called = call_with_service_limits(
        work, service, "url", "result", "string", "endpoint_id", limits, "request_id", rows_per_task
    )
    return called.select("request_id", "endpoint_id", "result", "called")


def balanced_groups_by_latency(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Deal pending requests into ``n`` groups balanced by expected call time.

    A request is pending when it has a URL and no successful call. Its
    expected time is the exact lower median latency of successful calls to
    its endpoint (all successful calls when the endpoint has none or is
    null). Requests are assigned largest first, each to the group with the
    smallest total so far (see :mod:`inflight.operators.balance`).
    """
    from inflight.plans.calllog import lower_median_by_group

    ensure_workspace(spark)
    # Read three times (medians per endpoint and overall, pending requests): de-duplicate once.
    ok = (
        distinct_calls(
            spark, base_dir, "endpoint_id", "request_id", "started_at", "finished_at", "status",
            where=is_success(),
        )
        .select("call_id", "endpoint_id", "request_id", micros_between("started_at", "finished_at").alias("__us"))
        .checkpoint()
    )
    pending = (
        distinct_requests(spark, base_dir, "endpoint_id", "url")
        .filter(F.col("url").isNotNull())
        .join(ok.select("request_id"), "request_id", "left_anti")
    )
    per_endpoint = lower_median_by_group(
        ok.filter(F.col("endpoint_id").isNotNull()), "endpoint_id", "__us", "call_id", "__ep_us"
    )
    overall = lower_median_by_group(
        ok.withColumn("__all", F.lit(0)), "__all", "__us", "call_id", "__all_us"
    ).first()
    fallback = overall["__all_us"] if overall else 0
    costed = pending.join(per_endpoint, "endpoint_id", "left").select(
        "request_id", F.coalesce("__ep_us", F.lit(fallback)).cast("long").alias("__cost")
    )
    grouped = balanced_groups(costed, "__cost", "request_id", n)
    return grouped.select(
        "request_id", "group_id", (F.col("__cost") / F.lit(1000.0)).alias("est_ms")
    )
