"""Declared schemas and readers for the enrichment tables.

Every table is read with its schema declared, never inferred, so that a
column that changes type upstream fails the read instead of silently changing
results. Readers return lazy DataFrames: Catalyst prunes the columns a job
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("endpoint_id", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("budget_s", T.DoubleType()),
    ]
)

ENDPOINTS = T.StructType(
    [
        T.StructField("endpoint_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("base_path", T.StringType()),
        T.StructField("max_in_flight", T.IntegerType()),
        T.StructField("rate_limit_per_s", T.IntegerType()),
        T.StructField("timeout_ms", T.IntegerType()),
        T.StructField("max_attempts", T.IntegerType()),
        T.StructField("cache_ttl_s", T.IntegerType()),
        T.StructField("owner", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CALL_LOG = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("batch_seq", T.IntegerType()),
        T.StructField("worker", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RESULT_CACHE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("endpoint_id", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source_run_id", T.LongType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("n_partitions", T.IntegerType()),
        T.StructField("max_workers", T.IntegerType()),
        T.StructField("n_groups", T.IntegerType()),
        T.StructField("batch_rows", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

PRICE_LIST = T.StructType(
    [
        T.StructField("price_id", T.LongType()),
        T.StructField("endpoint_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("charged_on", T.StringType()),
        T.StructField("price_micros", T.LongType()),
        T.StructField("currency", T.StringType()),
    ]
)

CUSTOMER = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_acctbal", T.DoubleType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: Mapping[str, T.StructType] = {
    "requests": REQUESTS,
    "endpoints": ENDPOINTS,
    "call_log": CALL_LOG,
    "result_cache": RESULT_CACHE,
    "runs": RUNS,
    "price_list": PRICE_LIST,
    "customer": CUSTOMER,
    "pages": PAGES,
    "events": EVENTS,
}


def table_file(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_file(base_dir, name))


def records_source(
    spark: SparkSession,
    records: Iterable[Mapping | Sequence],
    schema: T.StructType | str,
) -> DataFrame:
    """Make a typed work table from in-memory records and a declared schema.

    Non-nullable fields are enforced: a null there raises on creation. Meant
    for small driver-side inputs such as fixtures and parameter tables; large
    inputs come from :func:`read_table`.
    """
    return spark.createDataFrame(list(records), schema=schema, verifySchema=True)


def id_range(
    spark: SparkSession, start: int, stop: int, partitions: int | None = None
) -> DataFrame:
    """Consecutive ``row_id`` integers in ``[start, stop)`` spread over partitions.

    Generated on the executors by ``spark.range``; nothing passes through the
    driver. ``partitions`` changes only the layout, never the rows.
    """
    if stop < start:
        stop = start
    return spark.range(start, stop, 1, partitions).select(
        F.col("id").cast("int").alias("row_id")
    )
