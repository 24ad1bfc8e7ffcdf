"""How many other keys are used between two uses of the same key.

The distance between a use and the one before is what decides whether a cache that
keeps the most recently used keys still holds it. With uses numbered in order, it is the
length of the gap less the pairs of uses that lie entirely inside the gap: each of those
repeats a key that the gap has already seen.

Pairs inside gaps are counted by merging. The order is cut into blocks of bounded size.
Pairs that end in the same block are compared within one task, as are those that begin in
the same block. For all others it is enough to know how many pairs lead from one block to
another, a table with one row per two blocks. So a key with a large share of all uses
is spread over as many tasks as any others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inflight.operators.calls import ship_library
from inflight.operators.ordering import with_ordinal

BLOCK = 1 << 18  # a task holds a block's pairs, several times over while it compares them
MAX_BLOCKS = 4096  # blocks grow beyond this number, so that pairs of blocks stay few


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many of those before it are smaller, by merging halves."""
    n = len(values)
    rank = np.empty(n, np.int64)
    rank[np.lexsort((-np.arange(n), values))] = np.arange(n)  # among equals, the last comes first
    count, order = np.zeros(n, np.int64), np.arange(n)
    for bit in reversed(range(n.bit_length())):
        upper = (rank[order] >> bit) & 1
        lower_before = np.cumsum(1 - upper) - (1 - upper)
        half = rank[order] >> (bit + 1)
        begins = np.searchsorted(half, half)
        count[order] += upper * (lower_before - lower_before[begins])
        order = order[np.argsort(rank[order] >> bit, kind="stable")]
    return count


def with_previous_use(df: DataFrame, key: str, place: str, name: str = "previous", block: int = BLOCK) -> DataFrame:
    """Add the ``place`` of the row before with the same ``key`` (null: none).

    A key's rows are compared within blocks of places, and each block is linked with the one before.
    """
    blocked = df.withColumn("__block", F.floor(F.col(place) / block))
    near = blocked.withColumn(name, F.lag(place).over(Window.partitionBy(key, "__block").orderBy(place)))
    ends = blocked.groupBy(key, "__block").agg(F.min(place).alias("__first"), F.max(place).alias("__last"))
    before = F.lag("__last").over(Window.partitionBy(key).orderBy("__block"))
    linked = ends.select("__first", before.alias("__before")).where("__before IS NOT NULL")
    return (
        near.join(linked, F.col(place) == F.col("__first"), "left")
        .withColumn(name, F.coalesce(name, "__before"))
        .drop("__block", "__first", "__before")
    )


def reuse_distances(df: DataFrame, key: str, order_by: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``place`` (from 0, in ``order_by`` order, copies counted once) and ``distance`` of every row of ``df``.

    ``distance`` is the number of different other keys since the last use of ``key``, null on its first use.
    Keys are compared by 64-bit fingerprints.
    """
    ship_library()
    marked = df.select(*order_by, F.xxhash64(key).alias("key"))
    uses = with_ordinal(marked, order_by, "place", distinct=True).select("key", (F.col("place") - 1).alias("place"))
    uses = with_previous_use(uses, "key", "place", block=block).select("place", "previous").checkpoint()
    block = max(block, math.ceil(uses.count() / MAX_BLOCKS))
    pairs = uses.where("previous IS NOT NULL").select(
        "place", "previous", F.floor(F.col("place") / block).alias("ends"), F.floor(F.col("previous") / block).alias("begins")
    )

    def same_end(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        return rows.assign(inside=smaller_before(-rows["previous"].to_numpy()))

    def same_begin(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("previous", ascending=False)
        return rows.assign(inside=rows["inside"] + smaller_before(rows["ends"].to_numpy()))

    schema = "place long, previous long, ends long, begins long, inside long"
    counted = pairs.groupBy("ends").applyInPandas(same_end, schema).groupBy("begins").applyInPandas(same_begin, schema)

    # Pairs that end in an earlier block and begin in a later one, for every two blocks.
    between = pairs.groupBy("ends", "begins").agg(F.count("*").alias("n"))
    last = between.agg(F.max("ends").alias("last")).where("last IS NOT NULL")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    grid = last.select("last", every.alias("ends")).select("ends", every.alias("begins"))
    earlier = Window.partitionBy("begins").orderBy("ends").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ends").orderBy(F.desc("begins")).rowsBetween(Window.unboundedPreceding, -1)
    outer = (
        grid.join(between, ["ends", "begins"], "left")
        .withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("outer", F.coalesce(F.sum("n").over(later), F.lit(0)))
        .drop("n")
    )
    gap = F.col("place") - F.col("previous") - 1
    repeated = counted.join(outer, ["ends", "begins"]).select("place", (gap - F.col("inside") - F.col("outer")).alias("distance"))
    return repeated.unionByName(uses.where("previous IS NULL").select("place", F.lit(None).cast("long").alias("distance")))
