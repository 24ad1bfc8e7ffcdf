"""Analytics over the call log: latency, outcomes, retries, runs and tasks.

Every call-log row with the same call_id is a copy, so each job starts from
one row per call (projected first, then de-duplicated). Aggregations are
grouped on the job's key with partial aggregation before the shuffle, so a
hot endpoint or request collapses map-side. Exact order statistics use the
range-partitioned ordinal of :mod:`inflight.operators.ordering` instead of a
window over one group, so a hot endpoint never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflight.functions.calls import (
    is_success,
    latency_ms,
    micros_between,
    outcome,
    seconds_between,
    utc_date,
)
from inflight.operators.ordering import with_ordinal, with_prefix
from inflight.plans.common import distinct_calls, distinct_requests, endpoints_table
from inflight.sources.tables import read_table

LONGEST_CALL_BY_RUN_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT c.run_id, r.mode, count(*) AS n_calls, count(c.finished_at) AS n_finished,
       max((epoch_us(c.finished_at) - epoch_us(c.started_at)) / 1000.0) AS longest_ms
FROM c LEFT JOIN runs r ON r.run_id = c.run_id
GROUP BY c.run_id, r.mode
"""

CALL_LATENCY_BY_ENDPOINT_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
l AS (SELECT endpoint_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1000.0 AS ms FROM c
      WHERE finished_at IS NOT NULL),
r AS (SELECT endpoint_id, ms, row_number() OVER (PARTITION BY endpoint_id ORDER BY ms) AS k,
             count(*) OVER (PARTITION BY endpoint_id) AS m FROM l),
med AS (SELECT endpoint_id, ms AS median_ms FROM r WHERE k = (m + 1) // 2),
agg AS (SELECT endpoint_id, count(*) AS n_calls, count(finished_at) AS n_finished,
               avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0) AS mean_ms,
               max((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0) AS max_ms
        FROM c GROUP BY endpoint_id)
SELECT a.endpoint_id, a.n_calls, a.n_finished, med.median_ms, a.mean_ms, a.max_ms
FROM agg a LEFT JOIN med ON a.endpoint_id IS NOT DISTINCT FROM med.endpoint_id
"""

SLOWEST_CALLS_TOP_K_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
l AS (SELECT endpoint_id, call_id, request_id,
             (epoch_us(finished_at) - epoch_us(started_at)) / 1000.0 AS latency_ms
      FROM c WHERE finished_at IS NOT NULL AND endpoint_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint_id ORDER BY latency_ms DESC, call_id) AS rank FROM l)
SELECT endpoint_id, rank::INT AS rank, call_id, request_id, latency_ms FROM r WHERE rank <= 10
"""

TASK_SKEW_REPORT_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
t AS (SELECT run_id, partition_id, count(*) AS n FROM c GROUP BY ALL)
SELECT run_id, count(*) AS n_tasks, min(n) AS min_calls, max(n) AS max_calls,
       sum(n) / count(*) AS mean_calls, max(n) / (sum(n) / count(*)) AS skew
FROM t GROUP BY run_id
"""

RUN_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT r.run_id, r.mode, r.status, count(c.call_id) AS n_calls,
       count(DISTINCT c.request_id) AS n_requests,
       count(DISTINCT CASE WHEN c.finished_at IS NOT NULL AND c.status BETWEEN 200 AND 299
                           THEN c.request_id END) AS n_succeeded,
       count(c.call_id) - count(c.finished_at) AS n_unfinished,
       min(c.started_at) AS first_start, max(c.finished_at) AS last_end,
       (epoch_us(max(c.finished_at)) - epoch_us(min(c.started_at))) / 1e6 AS wall_s
FROM runs r LEFT JOIN c ON c.run_id = r.run_id
GROUP BY r.run_id, r.mode, r.status
"""

CALL_STATUS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
o AS (SELECT endpoint_id,
             CASE WHEN status IS NOT NULL THEN
                    CASE WHEN status BETWEEN 200 AND 299 THEN '2xx' WHEN status BETWEEN 300 AND 399 THEN '3xx'
                         WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx'
                         ELSE 'other' END
                  ELSE coalesce(error, 'unfinished') END AS outcome
      FROM c)
SELECT endpoint_id, outcome, count(*) AS n_calls,
       count(*) / sum(count(*)) OVER (PARTITION BY endpoint_id) AS share
FROM o GROUP BY endpoint_id, outcome
"""

RETRY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
t AS (SELECT run_id, request_id, any_value(endpoint_id) AS endpoint_id, max(attempt) AS top, count(*) AS n,
             bool_or(coalesce(finished_at IS NOT NULL AND status BETWEEN 200 AND 299, false)) AS ok
      FROM c GROUP BY run_id, request_id)
SELECT endpoint_id, count(*) AS n_tries, count(*) FILTER (WHERE top > 1) AS n_retried,
       count(*) FILTER (WHERE NOT ok) AS n_failed, sum(n) / count(*) AS mean_attempts
FROM t GROUP BY endpoint_id
"""

REPEAT_CALL_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT request_id, count(*) AS n_success, count(DISTINCT run_id) AS n_runs,
       min(finished_at) AS first_success_at, max(finished_at) AS last_success_at
FROM c WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299
GROUP BY request_id HAVING count(*) >= 2
"""

TIMEOUT_BREACHES_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT c.call_id, c.endpoint_id, (epoch_us(c.finished_at) - epoch_us(c.started_at)) / 1000.0 AS latency_ms,
       e.timeout_ms, c.error
FROM c JOIN endpoints e ON e.endpoint_id = c.endpoint_id
WHERE c.finished_at IS NOT NULL
  AND (epoch_us(c.finished_at) - epoch_us(c.started_at)) / 1000.0 > e.timeout_ms
"""

RATE_LIMIT_VIOLATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT c.endpoint_id, make_timestamptz(epoch_us(c.started_at) // 1000000 * 1000000) AS second_start,
       count(*) AS n_starts, any_value(e.rate_limit_per_s) AS rate_limit_per_s
FROM c JOIN endpoints e ON e.endpoint_id = c.endpoint_id
GROUP BY 1, 2 HAVING count(*) > any_value(e.rate_limit_per_s)
"""

PENDING_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint_id, ingested_at, url FROM requests),
c AS (SELECT DISTINCT * FROM call_log),
a AS (SELECT request_id, count(*) AS n_calls,
             bool_or(finished_at IS NOT NULL AND status BETWEEN 200 AND 299) AS ok,
             arg_max(CASE WHEN status IS NOT NULL THEN
                    CASE WHEN status BETWEEN 200 AND 299 THEN '2xx' WHEN status BETWEEN 300 AND 399 THEN '3xx'
                         WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx'
                         ELSE 'other' END
                  ELSE coalesce(error, 'unfinished') END, (started_at, call_id)) AS last_outcome
      FROM c GROUP BY request_id)
SELECT r.request_id, r.endpoint_id, r.ingested_at, coalesce(a.n_calls, 0) AS n_calls,
       coalesce(a.last_outcome, 'none') AS last_outcome
FROM r LEFT JOIN a ON a.request_id = r.request_id
WHERE r.url IS NOT NULL AND NOT coalesce(a.ok, false)
"""

REQUEST_TURNAROUND_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint_id, ingested_at FROM requests),
c AS (SELECT DISTINCT * FROM call_log),
a AS (SELECT request_id, count(*) AS n_calls,
             min(finished_at) FILTER (WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299) AS first_ok
      FROM c GROUP BY request_id)
SELECT r.request_id, r.endpoint_id, (epoch_us(a.first_ok) - epoch_us(r.ingested_at)) / 1e6 AS turnaround_s,
       a.n_calls
FROM r JOIN a ON a.request_id = r.request_id WHERE a.first_ok IS NOT NULL
"""

TENANT_USAGE_DAILY_SQL = """
WITH r AS (SELECT DISTINCT request_id, tenant FROM requests),
c AS (SELECT DISTINCT * FROM call_log)
SELECT lower(trim(r.tenant, ' ' || chr(9) || chr(13) || chr(10))) AS tenant, CAST(timezone('UTC', c.started_at) AS DATE) AS day,
       count(*) AS n_calls,
       count(*) FILTER (WHERE c.finished_at IS NOT NULL AND c.status BETWEEN 200 AND 299) AS n_succeeded,
       coalesce(sum((epoch_us(c.finished_at) - epoch_us(c.started_at)) / 1e6), 0) AS busy_s
FROM c LEFT JOIN r ON r.request_id = c.request_id
GROUP BY 1, 2
"""

MODE_RUNTIME_COMPARISON_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
w AS (SELECT c.run_id, r.mode, count(*) AS n,
             (epoch_us(max(c.finished_at)) - epoch_us(min(c.started_at))) / 1e6 AS wall_s
      FROM c JOIN runs r ON r.run_id = c.run_id
      WHERE r.status = 'succeeded' GROUP BY c.run_id, r.mode HAVING count(c.finished_at) > 0),
m AS (SELECT mode, count(*) AS n_runs, sum(n) AS n_calls, sum(wall_s) AS wall_s,
             sum(wall_s) / sum(n) AS s_per_call FROM w GROUP BY mode)
SELECT mode, n_runs, n_calls, wall_s, s_per_call,
       round(100 * s_per_call / (SELECT s_per_call FROM m WHERE mode = 'per_row'), 2) AS ratio_pct
FROM m
"""

TASK_EFFICIENCY_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
t AS (SELECT c.run_id, c.partition_id, any_value(r.mode) AS mode, any_value(r.max_workers) AS mw,
             count(*) AS n_calls, count(c.finished_at) AS n_fin,
             (epoch_us(max(c.finished_at)) - epoch_us(min(c.started_at))) / 1e6 AS actual_s,
             avg((epoch_us(c.finished_at) - epoch_us(c.started_at)) / 1e6) AS mean_s
      FROM c JOIN runs r ON r.run_id = c.run_id WHERE r.status = 'succeeded'
      GROUP BY c.run_id, c.partition_id)
SELECT run_id, partition_id, n_calls, (CASE WHEN mode = 'per_row' THEN 1 ELSE mw END)::INT AS slots,
       actual_s, ceil(n_calls / (CASE WHEN mode = 'per_row' THEN 1 ELSE mw END)) * mean_s AS ideal_s,
       CASE WHEN actual_s = 0 THEN NULL
            ELSE ceil(n_calls / (CASE WHEN mode = 'per_row' THEN 1 ELSE mw END)) * mean_s / actual_s END AS efficiency
FROM t WHERE n_fin > 0
"""

PEAK_IN_FLIGHT_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
e AS (SELECT run_id, partition_id, call_id, started_at AS t, 1 AS d FROM c
      UNION ALL
      SELECT run_id, partition_id, call_id, finished_at AS t, -1 AS d FROM c WHERE finished_at IS NOT NULL),
s AS (SELECT *, sum(d) OVER (PARTITION BY run_id, partition_id ORDER BY t, d, call_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflight FROM e),
p AS (SELECT run_id, partition_id, count(*) FILTER (WHERE d = 1) AS n_calls, max(inflight)::INT AS peak
      FROM s GROUP BY ALL)
SELECT p.run_id, p.partition_id, p.n_calls, p.peak AS peak_in_flight,
       (CASE WHEN r.mode = 'per_row' THEN 1 ELSE r.max_workers END)::INT AS allowed,
       p.peak > (CASE WHEN r.mode = 'per_row' THEN 1 ELSE r.max_workers END) AS over_cap
FROM p LEFT JOIN runs r ON r.run_id = p.run_id
"""

ENDPOINT_LIMIT_HEADROOM_SQL = """
WITH c AS (SELECT DISTINCT c.* FROM call_log c JOIN endpoints e ON e.endpoint_id = c.endpoint_id),
e AS (SELECT run_id, endpoint_id, call_id, started_at AS t, 1 AS d FROM c
      UNION ALL
      SELECT run_id, endpoint_id, call_id, finished_at AS t, -1 AS d FROM c WHERE finished_at IS NOT NULL),
s AS (SELECT *, sum(d) OVER (PARTITION BY run_id, endpoint_id ORDER BY t, d, call_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflight FROM e),
p AS (SELECT run_id, endpoint_id, count(*) FILTER (WHERE d = 1) AS n_calls, max(inflight)::INT AS peak
      FROM s GROUP BY ALL),
r AS (SELECT run_id, endpoint_id, max(n) AS peak_starts_per_s
      FROM (SELECT run_id, endpoint_id, epoch_us(started_at) // 1000000 AS sec, count(*) AS n FROM c GROUP BY ALL)
      GROUP BY ALL)
SELECT p.run_id, p.endpoint_id, p.n_calls, p.peak AS peak_in_flight, e.max_in_flight,
       r.peak_starts_per_s, e.rate_limit_per_s,
       p.peak > e.max_in_flight AS over_concurrency, r.peak_starts_per_s > e.rate_limit_per_s AS over_rate
FROM p JOIN r USING (run_id, endpoint_id) JOIN endpoints e ON e.endpoint_id = p.endpoint_id
"""

RETRY_PAYOFF_SQL = """
WITH c AS (SELECT DISTINCT * FROM call_log),
calls AS (SELECT endpoint_id, attempt, count(*) AS n_calls,
                 count(*) FILTER (WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299) AS n_succeeded
          FROM c GROUP BY endpoint_id, attempt),
tries AS (SELECT run_id, request_id, max(endpoint_id) AS endpoint_id,
                 min(attempt) FILTER (WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299) AS first_ok
          FROM c GROUP BY run_id, request_id),
per_ep AS (SELECT endpoint_id, count(*) AS n_tries FROM tries GROUP BY endpoint_id)
SELECT calls.endpoint_id, calls.attempt, calls.n_calls, calls.n_succeeded,
       calls.n_succeeded / calls.n_calls AS success_rate,
       (SELECT count(*) FROM tries t WHERE t.endpoint_id IS NOT DISTINCT FROM calls.endpoint_id
                                       AND t.first_ok <= calls.attempt) / per_ep.n_tries AS resolved_share
FROM calls JOIN per_ep ON per_ep.endpoint_id IS NOT DISTINCT FROM calls.endpoint_id
"""


def _calls(spark: SparkSession, base_dir: str, *cols: str, where=None) -> DataFrame:
    return distinct_calls(spark, base_dir, *cols, where=where)


def longest_call_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run with calls: its mode, calls made, calls finished and slowest call (ms)."""
    calls = _calls(spark, base_dir, "run_id", "started_at", "finished_at")
    per_run = calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("finished_at").alias("n_finished"),
        F.max(latency_ms()).alias("longest_ms"),
    )
    runs = read_table(spark, base_dir, "runs").select("run_id", "mode")
    return per_run.join(runs, "run_id", "left").select(
        "run_id", "mode", "n_calls", "n_finished", "longest_ms"
    )


def lower_median_by_group(
    df: DataFrame, group: str, value: str, tiebreak: str, name: str, distinct: bool = False
) -> DataFrame:
    """Exact lower median (the ceil(m/2)-th smallest) of ``value`` per ``group``.

    Rows are numbered in (group, value, tiebreak) order by range partitioning,
    so a group of any size is split over many tasks; the median row of each
    group is then picked by its ordinal. Rows with a null ``value`` are
    ignored. With ``distinct``, rows repeating (group, value, tiebreak) count
    once, dropped inside the range exchange.
    """
    rows = df.filter(F.col(value).isNotNull()).select(group, value, tiebreak)
    numbered = with_ordinal(rows, [group, value, tiebreak], "__ord", distinct=distinct)
    targets = numbered.groupBy(group).agg(
        (F.min("__ord") + F.ceil(F.count(F.lit(1)) / F.lit(2.0)) - F.lit(1)).alias("__ord")
    )
    return numbered.join(targets.select("__ord"), "__ord", "left_semi").select(
        group, F.col(value).alias(name)
    )


def call_latency_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint: calls, finished calls, and the exact lower median, mean and
    maximum latency (ms) of the finished ones."""
    calls = _calls(spark, base_dir, "endpoint_id", "started_at", "finished_at").withColumn(
        "latency_ms", latency_ms()
    )
    stats = calls.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("finished_at").alias("n_finished"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    raw = read_table(spark, base_dir, "call_log").select(
        "call_id", "endpoint_id", latency_ms().alias("latency_ms")
    )
    medians = lower_median_by_group(raw, "endpoint_id", "latency_ms", "call_id", "median_ms", distinct=True)
    return stats.join(
        medians, stats["endpoint_id"].eqNullSafe(medians["endpoint_id"]), "left"
    ).select(stats["endpoint_id"], "n_calls", "n_finished", "median_ms", "mean_ms", "max_ms")


def slowest_calls_top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest finished calls of each endpoint, ranked 1..k.

    ``row_number() <= k`` lets Spark keep only each endpoint's top k rows in
    every task before the shuffle (a partial window group limit), so even the
    busiest endpoint moves at most k rows per task.
    """
    calls = _calls(
        spark, base_dir, "endpoint_id", "request_id", "started_at", "finished_at",
        where=F.col("finished_at").isNotNull() & F.col("endpoint_id").isNotNull(),
    ).withColumn("latency_ms", latency_ms())
    w = Window.partitionBy("endpoint_id").orderBy(F.desc("latency_ms"), F.asc("call_id"))
    return (
        calls.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("endpoint_id", F.col("rank").cast("int"), "call_id", "request_id", "latency_ms")
    )


def peak_in_flight(calls: DataFrame, keys: list[str], distinct: bool = False) -> DataFrame:
    """Calls and the most calls in flight at one instant, per group of ``keys``.

    Each call becomes a +1 event at its start and a -1 event at its end (none
    while unfinished); ends sort before starts at the same instant, because a
    call ending at t does not overlap one starting at t. A global running sum
    over the sorted events (range partitioned, so one busy group's events
    are spread over many Spark tasks) minus the sum before the group's first
    event is the number in flight; its maximum per group is the peak.
    ``calls`` needs ``keys``, ``call_id``, ``started_at`` and ``finished_at``.
    With ``distinct``, copies of a call (identical rows) are dropped inside
    the range exchange of the events instead of by a shuffle of their own.
    """
    starts = calls.select(*keys, F.col("started_at").alias("t"), F.lit(1).alias("delta"), "call_id")
    ends = calls.filter(F.col("finished_at").isNotNull()).select(
        *keys, F.col("finished_at").alias("t"), F.lit(-1).alias("delta"), "call_id"
    )
    scanned = with_prefix(
        starts.unionByName(ends), keys + ["t", "delta", "call_id"], "delta", "__run", distinct=distinct
    )
    order = F.struct("t", "delta", "call_id")
    return scanned.groupBy(*keys).agg(
        F.sum(F.when(F.col("delta") > 0, 1).otherwise(0)).cast("long").alias("n_calls"),
        (F.max("__run") - F.min_by(F.col("__run") - F.col("delta"), order)).cast("int").alias("peak_in_flight"),
    )


def peak_in_flight_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most calls in flight at once in each (run, task), and whether that broke
    the run's allowed concurrency (1 for ``per_row``, else ``max_workers``)."""
    calls = read_table(spark, base_dir, "call_log").select(
        "call_id", "run_id", "partition_id", "started_at", "finished_at"
    )
    per_task = peak_in_flight(calls, ["run_id", "partition_id"], distinct=True)
    runs = read_table(spark, base_dir, "runs").select(
        "run_id",
        F.when(F.col("mode") == "per_row", F.lit(1)).otherwise(F.col("max_workers")).cast("int").alias("allowed"),
    )
    return per_task.join(runs, "run_id", "left").select(
        "run_id",
        "partition_id",
        "n_calls",
        "peak_in_flight",
        "allowed",
        (F.col("peak_in_flight") > F.col("allowed")).alias("over_cap"),
    )


def endpoint_limit_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and catalogued endpoint: peak calls in flight across all of the
    run's tasks and the most call starts in one whole second, against the
    endpoint's ``max_in_flight`` and ``rate_limit_per_s``.

    The audit counterpart of limit-keeping enrichment: it shows which runs
    would have been throttled or rejected by the service.
    """
    limits = endpoints_table(spark, base_dir, "endpoint_id", "max_in_flight", "rate_limit_per_s")
    calls = _calls(spark, base_dir, "run_id", "endpoint_id", "started_at", "finished_at").join(
        limits.select("endpoint_id"), "endpoint_id", "left_semi"
    )
    peaks = peak_in_flight(calls, ["run_id", "endpoint_id"])
    per_second = (
        calls.groupBy("run_id", "endpoint_id", F.date_trunc("second", "started_at").alias("s"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id", "endpoint_id")
        .agg(F.max("n").alias("peak_starts_per_s"))
    )
    return (
        peaks.join(per_second, ["run_id", "endpoint_id"])
        .join(limits, "endpoint_id")
        .select(
            "run_id",
            "endpoint_id",
            "n_calls",
            "peak_in_flight",
            "max_in_flight",
            "peak_starts_per_s",
            "rate_limit_per_s",
            (F.col("peak_in_flight") > F.col("max_in_flight")).alias("over_concurrency"),
            (F.col("peak_starts_per_s") > F.col("rate_limit_per_s")).alias("over_rate"),
        )
    )


def task_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: tasks with calls, fewest and most calls per task, mean, and
    skew = max / mean (1.0 when perfectly even)."""
    per_task = (
        _calls(spark, base_dir, "run_id", "partition_id")
        .groupBy("run_id", "partition_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_task.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.min("n").alias("min_calls"),
        F.max("n").alias("max_calls"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_calls"),
        (F.max("n") / (F.sum("n") / F.count(F.lit(1)))).alias("skew"),
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per run (with or without calls): calls, requests served,
    requests answered, unfinished calls, first start, last end and span.

    Distinct requests are counted in two aggregation levels, first per
    (run, request) and then per run, rather than with distinct aggregates.
    """
    calls = _calls(spark, base_dir, "run_id", "request_id", "started_at", "finished_at", "status")
    per_request = calls.groupBy("run_id", "request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(is_success().cast("int")).alias("ok"),
        F.sum(F.col("finished_at").isNull().cast("int")).alias("open"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_end"),
    )
    per_run = per_request.groupBy("run_id").agg(
        F.sum("n").alias("n_calls"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("ok").alias("n_succeeded"),
        F.sum("open").alias("n_unfinished"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    runs = read_table(spark, base_dir, "runs").select("run_id", "mode", "status")
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "mode",
        "status",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("n_calls", "n_requests", "n_succeeded", "n_unfinished")
        ],
        "first_start",
        "last_end",
        seconds_between("first_start", "last_end").alias("wall_s"),
    )


def _succeeded_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        read_table(spark, base_dir, "runs")
        .filter(F.col("status") == "succeeded")
        .select("run_id", "mode", "max_workers")
    )


def mode_runtime_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds per call of each calling mode over its succeeded runs, and that
    time as a percentage of the one-call-at-a-time (``per_row``) mode."""
    calls = _calls(spark, base_dir, "run_id", "started_at", "finished_at")
    per_run = (
        calls.join(_succeeded_runs(spark, base_dir), "run_id")
        .groupBy("run_id", "mode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("finished_at").alias("n_finished"),
            seconds_between(F.min("started_at"), F.max("finished_at")).alias("wall_s"),
        )
        .filter(F.col("n_finished") > 0)
    )
    per_mode = per_run.groupBy("mode").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("n").alias("n_calls"),
        F.sum("wall_s").alias("wall_s"),
    ).withColumn("s_per_call", F.col("wall_s") / F.col("n_calls"))
    # One row per calling mode: a window over the whole (tiny) table.
    baseline = F.max(F.when(F.col("mode") == "per_row", F.col("s_per_call"))).over(Window.partitionBy())
    return per_mode.withColumn(
        "ratio_pct", F.round(F.lit(100.0) * F.col("s_per_call") / baseline, 2)
    ).select("mode", "n_runs", "n_calls", "wall_s", "s_per_call", "ratio_pct")


def task_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (run, task) of succeeded runs: actual span against the ideal
    ceil(calls / slots) x mean latency, and their ratio."""
    calls = _calls(spark, base_dir, "run_id", "partition_id", "started_at", "finished_at")
    per_task = (
        calls.join(_succeeded_runs(spark, base_dir), "run_id")
        .groupBy("run_id", "partition_id")
        .agg(
            F.first("mode").alias("mode"),
            F.first("max_workers").alias("max_workers"),
            F.count(F.lit(1)).alias("n_calls"),
            F.count("finished_at").alias("n_finished"),
            seconds_between(F.min("started_at"), F.max("finished_at")).alias("actual_s"),
            F.avg(micros_between("started_at", "finished_at") / F.lit(1e6)).alias("mean_s"),
        )
        .filter(F.col("n_finished") > 0)
    )
    slots = F.when(F.col("mode") == "per_row", F.lit(1)).otherwise(F.col("max_workers"))
    ideal = F.ceil(F.col("n_calls") / slots) * F.col("mean_s")
    return per_task.select(
        "run_id",
        "partition_id",
        "n_calls",
        slots.cast("int").alias("slots"),
        "actual_s",
        ideal.alias("ideal_s"),
        F.when(F.col("actual_s") != 0, ideal / F.col("actual_s")).alias("efficiency"),
    )


def call_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls per (endpoint, outcome) and their share of the endpoint's calls."""
    calls = _calls(spark, base_dir, "endpoint_id", "status", "error")
    counts = calls.groupBy("endpoint_id", outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_calls")
    )
    return counts.withColumn(
        "share", F.col("n_calls") / F.sum("n_calls").over(Window.partitionBy("endpoint_id"))
    )


def retry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint: tries (a request within a run), tries that needed a retry,
    tries that never succeeded, and calls per try."""
    calls = _calls(
        spark, base_dir, "run_id", "request_id", "endpoint_id", "attempt", "status", "finished_at"
    )
    tries = calls.groupBy("run_id", "request_id").agg(
        F.max("endpoint_id").alias("endpoint_id"),
        F.max("attempt").alias("top"),
        F.count(F.lit(1)).alias("n"),
        F.max(is_success().cast("int")).alias("ok"),
    )
    return tries.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("n_tries"),
        F.sum((F.col("top") > 1).cast("long")).alias("n_retried"),
        F.sum((F.col("ok") == 0).cast("long")).alias("n_failed"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_attempts"),
    )


def repeat_call_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests answered successfully more than once, with the runs involved."""
    ok = _calls(spark, base_dir, "request_id", "run_id", "status", "finished_at", where=is_success())
    return (
        ok.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n_success"),
            F.countDistinct("run_id").alias("n_runs"),
            F.min("finished_at").alias("first_success_at"),
            F.max("finished_at").alias("last_success_at"),
        )
        .filter(F.col("n_success") >= 2)
    )


def timeout_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished calls slower than their endpoint's configured timeout."""
    calls = _calls(
        spark, base_dir, "endpoint_id", "started_at", "finished_at", "error",
        where=F.col("finished_at").isNotNull(),
    )
    limits = endpoints_table(spark, base_dir, "endpoint_id", "timeout_ms")
    return (
        calls.join(limits, "endpoint_id")
        .withColumn("latency_ms", latency_ms())
        .filter(F.col("latency_ms") > F.col("timeout_ms"))
        .select("call_id", "endpoint_id", "latency_ms", "timeout_ms", "error")
    )


def rate_limit_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(endpoint, second) pairs with more call starts than the endpoint's rate limit."""
    calls = _calls(spark, base_dir, "endpoint_id", "started_at")
    limits = endpoints_table(spark, base_dir, "endpoint_id", "rate_limit_per_s")
    return (
        calls.join(limits, "endpoint_id")
        .groupBy("endpoint_id", F.date_trunc("second", "started_at").alias("second_start"))
        .agg(F.count(F.lit(1)).alias("n_starts"), F.first("rate_limit_per_s").alias("rate_limit_per_s"))
        .filter(F.col("n_starts") > F.col("rate_limit_per_s"))
    )


def _calls_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = _calls(spark, base_dir, "request_id", "started_at", "finished_at", "status", "error")
    return calls.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.max(is_success().cast("int")).alias("ok"),
        F.min(F.when(is_success(), F.col("finished_at"))).alias("first_ok"),
        F.max(F.struct("started_at", "call_id", outcome().alias("outcome"))).alias("__last"),
    )


def pending_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with a URL and no successful call yet: the restart work list."""
    requests = distinct_requests(spark, base_dir, "endpoint_id", "ingested_at", "url").filter(
        F.col("url").isNotNull()
    )
    per_request = _calls_per_request(spark, base_dir)
    return (
        requests.join(per_request, "request_id", "left")
        .filter(F.coalesce(F.col("ok"), F.lit(0)) == 0)
        .select(
            "request_id",
            "endpoint_id",
            "ingested_at",
            F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
            F.coalesce(F.col("__last.outcome"), F.lit("none")).alias("last_outcome"),
        )
    )


def request_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from a request's arrival to its first successful answer."""
    requests = distinct_requests(spark, base_dir, "endpoint_id", "ingested_at")
    per_request = _calls_per_request(spark, base_dir).filter(F.col("first_ok").isNotNull())
    return requests.join(per_request, "request_id").select(
        "request_id",
        "endpoint_id",
        seconds_between("ingested_at", "first_ok").alias("turnaround_s"),
        "n_calls",
    )


def tenant_usage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, answered calls and seconds spent waiting, per tenant and UTC day.

    Tenants are compared lower-cased without surrounding blanks (space, tab,
    CR, LF); a null tenant is a group of its own.
    """
    calls = _calls(spark, base_dir, "request_id", "started_at", "finished_at", "status")
    tenants = distinct_requests(spark, base_dir, "tenant").select(
        "request_id", F.lower(F.btrim("tenant", F.lit(" \t\r\n"))).alias("tenant")
    )
    return (
        calls.join(tenants, "request_id", "left")
        .groupBy("tenant", utc_date("started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.sum(is_success().cast("long")).alias("n_succeeded"),
            F.coalesce(F.sum(seconds_between("started_at", "finished_at")), F.lit(0.0)).alias("busy_s"),
        )
    )


def latency_quantiles_approx(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per endpoint: finished calls and approximate p50, p95 and p99 latency (ms).

    ``percentile_approx`` keeps a fixed-size quantile summary per group in
    each task (rank error about 1 / ``accuracy``) and returns values that
    occur in the group.
    """
    calls = _calls(
        spark, base_dir, "endpoint_id", "started_at", "finished_at", where=F.col("finished_at").isNotNull()
    ).withColumn("latency_ms", latency_ms())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return calls.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("n_finished"), q.alias("__q")
    ).select(
        "endpoint_id",
        "n_finished",
        F.col("__q")[0].alias("p50_ms"),
        F.col("__q")[1].alias("p95_ms"),
        F.col("__q")[2].alias("p99_ms"),
    )



def retry_payoff_by_attempt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint and attempt number: calls made, successes, success rate,
    and the share of tries (a request within a run) resolved by that attempt.

    Where ``resolved_share`` stops growing, further attempts no longer pay
    off; that is the evidence for an endpoint's ``max_attempts``. The
    cumulative share is a running sum over attempt numbers within each
    endpoint, on a table of endpoints x attempts.
    """
    calls = _calls(spark, base_dir, "run_id", "request_id", "endpoint_id", "attempt", "status", "finished_at")
    per_attempt = calls.groupBy("endpoint_id", "attempt").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(is_success().cast("long")).alias("n_succeeded"),
    )
    tries = calls.groupBy("run_id", "request_id").agg(
        F.max("endpoint_id").alias("endpoint_id"),
        F.min(F.when(is_success(), F.col("attempt"))).alias("first_ok"),
    )
    n_tries = tries.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("n_tries"))
    resolved = tries.filter(F.col("first_ok").isNotNull()).groupBy(
        "endpoint_id", F.col("first_ok").alias("attempt")
    ).agg(F.count(F.lit(1)).alias("n_resolved"))
    # Every attempt number of an endpoint, with the tries first resolved there (or 0).
    steps = per_attempt.join(
        resolved,
        (per_attempt["endpoint_id"].eqNullSafe(resolved["endpoint_id"])) & (per_attempt["attempt"] == resolved["attempt"]),
        "full",
    ).select(
        F.coalesce(per_attempt["endpoint_id"], resolved["endpoint_id"]).alias("endpoint_id"),
        F.coalesce(per_attempt["attempt"], resolved["attempt"]).alias("attempt"),
        "n_calls",
        "n_succeeded",
        F.coalesce("n_resolved", F.lit(0)).alias("n_resolved"),
    )
    running = F.sum("n_resolved").over(
        Window.partitionBy("endpoint_id").orderBy("attempt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        steps.withColumn("__resolved", running)
        .filter(F.col("n_calls").isNotNull())
        .join(n_tries, steps["endpoint_id"].eqNullSafe(n_tries["endpoint_id"]))
        .select(
            steps["endpoint_id"],
            "attempt",
            "n_calls",
            "n_succeeded",
            (F.col("n_succeeded") / F.col("n_calls")).alias("success_rate"),
            (F.col("__resolved") / F.col("n_tries")).alias("resolved_share"),
        )
    )
