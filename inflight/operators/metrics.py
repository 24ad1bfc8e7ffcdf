"""Measurements of a call job's layout and results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def longest_call(df: DataFrame, col: str, output: str = "longest_time") -> DataFrame:
    """One row with the largest value of ``col`` (null for an empty table).

    Add the call's duration as a column first: a nondeterministic call UDF
    cannot sit inside an aggregate.
    """
    return df.agg(F.max(col).alias(output))


def batch_profile(
    df: DataFrame,
    partition_id: Column,
    n_partitions: int,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Rows and call batches that each task receives once rows are placed with
    ``repartitionById(n_partitions, partition_id)``.

    A task cuts its rows into batches of exactly ``batch_rows`` (the last may be
    shorter). Counting the ids tells all that without moving a row: one row per
    task with rows, ``partition_id, n_rows, n_batches, max_batch``.
    """
    task = F.coalesce(F.pmod(partition_id.cast("int"), F.lit(n_partitions)), F.lit(0)).alias("partition_id")
    size = F.count(F.lit(1))
    return df.groupBy(task).agg(
        size.alias("n_rows"),
        F.ceil(size / batch_rows).cast("long").alias("n_batches"),
        F.least(size, F.lit(batch_rows).cast("long")).alias("max_batch"),
    )
