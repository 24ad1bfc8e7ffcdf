"""Small helpers shared by the jobs: distinct inputs and size-checked broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.functions.calls import distinct_by
from inflight.sources.tables import read_table

# Largest table the jobs broadcast; the endpoint catalogue is far below it.
BROADCAST_MAX_ROWS = 100_000


def distinct_requests(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """Requests with the given columns, one row per request_id.

    Rows with equal request_id are redeliveries of the same request; the
    projection comes first so that the de-duplicating shuffle carries only
    the columns the job needs.
    """
    wanted = ["request_id"] + [c for c in cols if c != "request_id"]
    return distinct_by(read_table(spark, base_dir, "requests").select(*wanted), "request_id")


def spread_requests(spark: SparkSession, base_dir: str, n_tasks: int | None, *cols: str) -> DataFrame:
    """Distinct requests with the given columns, spread over the call tasks.

    One shuffle hash-partitions on request_id (distinct ids deal evenly) and
    the copies are dropped inside each task.
    """
    from inflight.operators.groups import spread_distinct

    wanted = ["request_id"] + [c for c in cols if c != "request_id"]
    rows = read_table(spark, base_dir, "requests").select(*wanted)
    return spread_distinct(rows, call_tasks(spark, n_tasks), "request_id")


def distinct_calls(spark: SparkSession, base_dir: str, *cols: str, where=None) -> DataFrame:
    """Call-log rows with the given columns, one per call_id (repeats are copies).

    ``where`` filters before de-duplication: copies pass or fail together, so
    the result is the same, and the filter reaches the scan and shrinks the
    shuffle.
    """
    wanted = ["call_id"] + [c for c in cols if c != "call_id"]
    calls = read_table(spark, base_dir, "call_log")
    if where is not None:
        calls = calls.filter(where)
    return distinct_by(calls.select(*wanted), "call_id")


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Larger tables are returned as they are and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def endpoints_table(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The endpoint catalogue (one row per endpoint_id), broadcast after a size check."""
    ep = read_table(spark, base_dir, "endpoints")
    if cols:
        ep = ep.select(*cols)
    return small(ep)


def call_tasks(spark: SparkSession, n_tasks: int | None) -> int:
    """Tasks to spread calls over: ``n_tasks`` if given, else the cluster's
    parallelism (total executor cores), and never fewer than 8."""
    if n_tasks:
        return n_tasks
    return max(8, spark.sparkContext.defaultParallelism)


def source_tag(base_dir: str) -> str:
    """Short stable tag naming stored tables that belong to one input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
