"""Spreading rows over tasks and dealing them into execution groups.

Slow calls make task time proportional to the rows a task holds, so the
layout before the calls decides the job's wall time. Small tables often
arrive as one partition (one file, one row group): without spreading, a
single task would make every call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inflight.operators.ordering import partition_offsets, with_ordinal

_PID = "__spread_pid"


def spread(df: DataFrame, n: int) -> DataFrame:
    """Round-robin the rows over ``n`` tasks (Spark's ``repartition(n)``).

    Each input partition deals its rows in turn, so task sizes differ by at
    most the number of input partitions; explicit repartitions are never
    coalesced by adaptive execution.
    """
    return df.repartition(n)


def spread_distinct(df: DataFrame, n: int, key: str) -> DataFrame:
    """Spread rows over ``n`` tasks and drop copies of ``key`` in one shuffle.

    Hash partitioning on a key whose values are (nearly) all distinct deals
    rows evenly, and it already groups copies together, so the
    de-duplication that follows needs no second exchange.
    """
    return df.repartition(n, key).dropDuplicates([key])


def spread_exact(df: DataFrame, n: int) -> DataFrame:
    """Deal rows over ``n`` tasks so that sizes differ by at most one.

    Every row gets a position 0..N-1 from its input partition's offset (a
    count per input partition, one small row each) and goes to task
    ``position mod n`` by ``repartitionById``. The input is read twice, so it
    must be deterministic, such as a table scan or a checkpoint.
    """
    located = df.withColumn(_PID, F.spark_partition_id()).withColumn(
        "__spread_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    offsets = partition_offsets(df).withColumnRenamed("__pid", _PID)
    position = F.col("__before") + F.col("__spread_idx")
    return (
        located.join(F.broadcast(offsets), _PID)
        .repartitionById(n, F.pmod(position, F.lit(n)).cast("int"))
        .drop(_PID, "__spread_idx", "__before")
    )


def task_sizes(df: DataFrame) -> DataFrame:
    """Rows held by each task of ``df``: ``(partition_id int, n_rows bigint)``.

    Tasks without rows do not appear.
    """
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def row_ordinal(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "ordinal"
) -> DataFrame:
    """Number rows 1..N in ``order_by`` order (a unique key), at any table size."""
    return with_ordinal(df, order_by, name)


def assign_groups(
    df: DataFrame,
    n: int,
    order_by: Sequence[str | Column],
    group_col: str = "group_id",
    ordinal_col: str = "ordinal",
    distinct: bool = False,
) -> DataFrame:
    """Deal rows into ``n`` execution groups whose sizes differ by at most one.

    Rows are numbered 1..N in ``order_by`` order and row k goes to group
    ``(k - 1) mod n``; with N < n only N groups are non-empty. With
    ``distinct``, copies of an ordering key count once.
    """
    numbered = with_ordinal(df, order_by, ordinal_col, distinct=distinct)
    return numbered.withColumn(
        group_col, F.pmod(F.col(ordinal_col) - F.lit(1), F.lit(n)).cast("int")
    )


def pack_groups(
    df: DataFrame,
    n: int,
    order_by: Sequence[str | Column],
    item_cols: Sequence[str],
    group_col: str = "group_id",
    items_col: str = "items",
    count_col: str = "n_items",
    distinct: bool = False,
) -> DataFrame:
    """Collapse each execution group into one row holding its items in order.

    Items are ``struct(ordinal, *item_cols)`` sorted by ordinal. A group's
    items become one array value, so a group must fit in one task's memory:
    choose ``n`` so that N / n rows fit (:func:`inflight.plans` jobs run
    groups with :func:`inflight.operators.calls.call_groups`, which streams
    each group instead of packing it).
    """
    grouped = assign_groups(df, n, order_by, group_col, "ordinal", distinct)
    item = F.struct(F.col("ordinal"), *[F.col(c) for c in item_cols])
    return grouped.groupBy(group_col).agg(
        F.count(F.lit(1)).alias(count_col),
        F.sort_array(F.collect_list(item)).alias(items_col),
    )
