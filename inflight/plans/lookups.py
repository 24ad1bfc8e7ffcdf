"""Per-row lookup jobs over the web-page and event tables.

Each job runs one call operator over a whole table: pages are looked up by
URL (the MD5 stand-in service), events and pages get nominal call
durations. They show every operator on its own, outside the request
pipeline: materializing results, spreading, execution groups, the per-row
baseline against the concurrent path, and per-row arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.service import md5_lookup, nominal_duration
from inflight.operators.calls import call_concurrent, call_groups, call_per_row
from inflight.operators.columns import increment
from inflight.operators.groups import assign_groups, spread, spread_exact, task_sizes
from inflight.operators.metrics import longest_call
from inflight.operators.sinks import materialize
from inflight.plans.common import call_tasks
from inflight.session import new_table_path
from inflight.sources.tables import read_table

# DuckDB SQL stating each job's result.
MATERIALIZE_SQL = "SELECT page_id, md5(url) AS result FROM pages"

SPREAD_SQL = """
WITH n AS (SELECT count(*) AS total FROM pages), t AS (SELECT range AS task FROM range(8))
SELECT (total // 8 + CASE WHEN task < total % 8 THEN 1 ELSE 0 END)::BIGINT AS n_rows FROM n, t
"""

ASSIGN_GROUPS_SQL = """
SELECT page_id, ((row_number() OVER (ORDER BY url NULLS FIRST, page_id) - 1) % 5)::INT AS group_id FROM pages
"""

LONGEST_CALL_SQL = "SELECT max(3 + page_id % 3)::INT AS longest_time FROM pages"

INCREMENT_SQL = "SELECT event_id, trunc(value + 1)::INT AS v2 FROM events"

CALL_PER_ROW_SQL = "SELECT page_id, (3 + page_id % 3)::INT AS run_time FROM pages"

CALL_CONCURRENT_SQL = "SELECT event_id, (3 + user_id % 3)::INT AS duration FROM events"

CALL_GROUPS_SQL = """
SELECT ((row_number() OVER (ORDER BY url NULLS FIRST, page_id) - 1) % 5)::INT AS group_id, page_id, md5(url) AS result
FROM pages
"""


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    # The page body is never needed for a lookup: the scan reads two columns.
    return read_table(spark, base_dir, "pages").select("page_id", "url")


def _events(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "events").select("event_id", *cols)


def materialized_page_lookups(
    spark: SparkSession, base_dir: str, service: Callable[[str], str] = md5_lookup
) -> DataFrame:
    """Look up every page URL once and store the answers; reads make no calls."""
    pages = spread(_pages(spark, base_dir), call_tasks(spark, None))
    called = call_concurrent(pages, service, "url", "result", "string")
    return materialize(called.select("page_id", "result"), new_table_path(spark, "page_lookups"))


def spread_pages(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Rows per task after dealing the pages over ``n`` tasks (sizes within one)."""
    sizes = task_sizes(spread_exact(_pages(spark, base_dir).select("page_id"), n))
    missing = sizes.agg((F.lit(n) - F.count(F.lit(1))).alias("k"))
    empty = missing.select(F.explode(F.array_repeat(F.lit(0).cast("long"), F.col("k").cast("int"))).alias("n_rows"))
    return sizes.select("n_rows").unionByName(empty)


def page_groups(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Deal pages into ``n`` execution groups in URL order (null URLs first)."""
    return assign_groups(_pages(spark, base_dir), n, ["url", "page_id"]).select("page_id", "group_id")


def longest_page_call(
    spark: SparkSession, base_dir: str, duration: Callable[[int], int] = nominal_duration
) -> DataFrame:
    """Call ``duration(page_id)`` one page at a time in each of many tasks; report the longest."""
    timed = call_per_row(spread(_pages(spark, base_dir), call_tasks(spark, None)), duration, "page_id", "run_time", "int")
    return longest_call(timed, "run_time")


def increment_event_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """``v2 = value + 1`` truncated to an int, per event."""
    return _events(spark, base_dir, "value").select("event_id", increment("value").alias("v2"))


def page_durations_per_row(
    spark: SparkSession, base_dir: str, duration: Callable[[int], int] = nominal_duration
) -> DataFrame:
    """Baseline: a nominal duration per page, one call at a time per task."""
    pages = spread(_pages(spark, base_dir), call_tasks(spark, None))
    return call_per_row(pages, duration, "page_id", "run_time", "int").select(
        "page_id", "run_time"
    )


def event_durations_concurrent(
    spark: SparkSession, base_dir: str, duration: Callable[[int], int] = nominal_duration
) -> DataFrame:
    """A nominal duration per event user, many calls in flight per task."""
    events = spread(_events(spark, base_dir, "user_id"), call_tasks(spark, None))
    return call_concurrent(events, duration, "user_id", "duration", "int").select("event_id", "duration")


def page_groups_run(
    spark: SparkSession, base_dir: str, n: int = 5, service: Callable[[str], str] = md5_lookup
) -> DataFrame:
    """Run each execution group of pages in one task and look its URLs up."""
    grouped = assign_groups(_pages(spark, base_dir), n, ["url", "page_id"])
    return call_groups(grouped, service, "url", "result", "string", "group_id", n).select(
        "group_id", "page_id", "result"
    )
