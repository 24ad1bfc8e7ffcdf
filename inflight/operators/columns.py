"""Per-row and per-batch column operators, all JVM-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inflight.operators.ordering import with_ordinal


def increment(col: Column | str) -> Column:
    """``col + 1`` truncated toward zero to an int (1.5 -> 2, -2.5 -> -1)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c + F.lit(1)).cast("int")


def batch_context(
    df: DataFrame,
    value_col: str,
    batch_size: int,
    order_by: Sequence[str | Column],
    output: str,
    suffix: str = "_mutated",
    distinct: bool = False,
) -> DataFrame:
    """Give every value its suffix followed by all values of its logical batch.

    Rows are numbered 1..N in ``order_by`` order and cut into batches of
    ``batch_size`` consecutive rows. Each row gets
    ``value + suffix + ' ' + (the batch's non-null values, space-joined, in
    order)``. A null value yields null and is left out of the context.
    With ``distinct``, copies of an ordering key count once. The context is a
    window over the batch number: batches hold
    ``batch_size`` rows, so no window partition is large.
    """
    from pyspark.sql import Window

    numbered = with_ordinal(df, order_by, "__ord", distinct=distinct).withColumn(
        "__batch", F.floor((F.col("__ord") - F.lit(1)) / F.lit(batch_size))
    )
    members = F.collect_list(
        F.when(F.col(value_col).isNotNull(), F.struct(F.col("__ord"), F.col(value_col).alias("v")))
    ).over(Window.partitionBy("__batch"))
    context = F.array_join(F.transform(F.sort_array(members), lambda s: s["v"]), " ")
    return numbered.withColumn(
        output,
        F.when(
            F.col(value_col).isNotNull(),
            F.concat(F.col(value_col), F.lit(suffix), F.lit(" "), context),
        ),
    ).drop("__ord", "__batch")
