"""Execution groups balanced by expected call time (greedy, largest first).

The greedy rule: take items by cost descending (then by id), give each to
the group with the smallest total so far (ties to the lowest group number).
Run literally, it is a loop over every item. Costs here take few distinct
values (one expected latency per service), and for equal costs the rule has
a closed form:

Within a block of items of equal cost ``w``, starting from group totals
``T_g``, the j-th item that group g receives is assigned when its total is
``T_g + j*w``; the greedy therefore hands out the pairs ``(T_g + j*w, g)`` in
increasing order. The item of rank i in the block goes to the group of the
(i+1)-th smallest pair, found by bisection on the value level ``V`` with
``count(V) = sum_g max(0, (V - T_g) // w + 1)``. Costs are integers
(microseconds), so the arithmetic is exact.

Only the group totals at each block boundary (n numbers per block) are
computed on the driver; every item is assigned inside its own task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inflight.operators.calls import ship_library
from inflight.operators.ordering import with_ordinal

# (item, group) pairs that one step of the search holds in memory.
SEARCH_PAIRS = 1_000_000


def _counts_upto(level: np.ndarray, totals: np.ndarray, w: int) -> np.ndarray:
    """Pairs with value <= level, for each level (vectorized over levels)."""
    diff = level[:, None] - totals[None, :]
    per = np.where(diff >= 0, diff // w + 1, 0)
    return per.sum(axis=1)


def _level(need: np.ndarray, totals: np.ndarray, w: int) -> np.ndarray:
    """Smallest pair value V with at least ``need`` pairs <= V (per entry)."""
    lo = np.full(len(need), totals.min() - 1, dtype=np.int64)
    hi = np.full(len(need), totals.min() + int(need.max(initial=1)) * w + 1, dtype=np.int64)
    while True:
        open_ = hi - lo > 1
        if not open_.any():
            return hi
        mid = lo + (hi - lo) // 2
        ok = _counts_upto(mid, totals, w) >= need
        hi = np.where(open_ & ok, mid, hi)
        lo = np.where(open_ & ~ok, mid, lo)


def assign_in_block(ranks: np.ndarray, totals: np.ndarray, w: int) -> np.ndarray:
    """Group of each item rank (0-based) within a block of cost ``w``.

    Once every group has caught up with the fullest one, the groups take turns
    in a fixed order. Only the items before that are placed by search, a
    bounded number of (item, group) pairs at a time.
    """
    totals = np.asarray(totals, dtype=np.int64)
    ranks = np.asarray(ranks, dtype=np.int64)
    if w <= 0:
        return np.full(len(ranks), int(np.argmin(totals)), dtype=np.int64)
    behind = -((totals - totals.max()) // w)
    turns = np.argsort(totals + behind * w, kind="stable")
    groups = turns[(ranks - behind.sum()) % len(totals)]
    early = np.flatnonzero(ranks < behind.sum())
    step = max(1, SEARCH_PAIRS // len(totals))
    for some in (early[i : i + step] for i in range(0, len(early), step)):
        groups[some] = _search(ranks[some], totals, w)
    return groups


def _search(ranks: np.ndarray, totals: np.ndarray, w: int) -> np.ndarray:
    """Groups of the given ranks by bisection on the value level."""
    level = _level(ranks + 1, totals, w)
    nth = ranks - _counts_upto(level - 1, totals, w)
    diff = level[:, None] - totals[None, :]
    at_level = (diff >= 0) & (diff % w == 0)
    order = np.cumsum(at_level, axis=1) - 1
    return (at_level & (order == nth[:, None])).argmax(axis=1)


def block_totals(totals: np.ndarray, w: int, count: int) -> np.ndarray:
    """Group totals after a block of ``count`` items of cost ``w``."""
    totals = np.asarray(totals, dtype=np.int64)
    if count == 0 or w <= 0:
        return totals.copy()
    level = _level(np.array([count], dtype=np.int64), totals, w)[0]
    d = level - 1 - totals
    below = np.where(d >= 0, d // w + 1, 0)
    at = ((level - totals) >= 0) & ((level - totals) % w == 0)
    chosen_at = at & (np.cumsum(at) <= count - below.sum())
    return totals + (below + chosen_at) * w


def balanced_groups(
    df: DataFrame, cost_col: str, id_col: str, n: int, group_col: str = "group_id"
) -> DataFrame:
    """Assign rows to ``n`` groups by the greedy largest-cost-first rule.

    ``cost_col`` holds non-negative integer costs with few distinct values
    (for example one expected latency per service); ``id_col`` breaks ties.
    """
    ship_library()
    numbered = with_ordinal(df, [F.desc(cost_col), F.asc(id_col)], "__rank")
    # Counted from the stored order, so that what leads to ``df`` runs only once.
    blocks = (
        numbered.groupBy(cost_col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc(cost_col)).collect()
    )
    totals = np.zeros(n, dtype=np.int64)
    plan: dict[int, tuple[int, list[int]]] = {}
    start = 0
    for row in blocks:
        w, c = int(row[cost_col]), int(row["n"])
        plan[w] = (start, totals.tolist())
        totals = block_totals(totals, w, c)
        start += c
    schema = T.StructType(list(numbered.schema.fields) + [T.StructField(group_col, T.IntegerType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            costs = np.asarray(b.column(b.schema.get_field_index(cost_col)).to_numpy(zero_copy_only=False), dtype=np.int64)
            ranks = np.asarray(b.column(b.schema.get_field_index("__rank")).to_numpy(zero_copy_only=False), dtype=np.int64) - 1
            groups = np.zeros(len(costs), dtype=np.int64)
            for w in np.unique(costs):
                sel = costs == w
                first, t = plan[int(w)]
                groups[sel] = assign_in_block(ranks[sel] - first, np.array(t, dtype=np.int64), int(w))
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(groups.astype(np.int32))],
                schema=b.schema.append(pa.field(group_col, pa.int32())),
            )

    return numbered.mapInArrow(assign, schema).drop("__rank")


def greedy_one_by_one(costs: Sequence[int], ids: Sequence[int], n: int) -> dict[int, int]:
    """Item-by-item greedy assignment, for checking small inputs."""
    order = sorted(range(len(costs)), key=lambda k: (-costs[k], ids[k]))
    totals = [0] * n
    out = {}
    for k in order:
        g = min(range(n), key=lambda x: (totals[x], x))
        out[ids[k]] = g
        totals[g] += costs[k]
    return out
