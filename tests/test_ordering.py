"""Ordinals, prefix scans, runs, as-of matching, spreading and balancing,
each checked against a brute-force computation on small, skewed inputs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from inflight.operators.balance import assign_in_block, balanced_groups, greedy_one_by_one
from inflight.operators.groups import assign_groups, pack_groups, spread_exact, task_sizes
from inflight.operators.ordering import number_runs, with_ordinal, with_prefix
from inflight.sources.tables import records_source


def _skewed_rows(n: int, seed: int = 3):
    rng = random.Random(seed)
    # A third of the rows share key 0 (a hot key); the rest spread out.
    return [(i, 0 if i % 3 == 0 else rng.randint(1, 40), rng.randint(0, 5)) for i in range(n)]


def test_ordinal_matches_sorted_position(spark):
    rows = _skewed_rows(3000)
    df = records_source(spark, rows, "id long, k int, v int")
    got = {r.id: r.ordinal for r in with_ordinal(df, ["k", "id"], partitions=7).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_ordinal_plan_never_uses_a_single_partition(spark):
    df = records_source(spark, _skewed_rows(500), "id long, k int, v int")
    plan = with_ordinal(df, ["k", "id"], partitions=4)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_prefix_sum_and_max(spark):
    rows = _skewed_rows(2000)
    df = records_source(spark, rows, "id long, k int, v int")
    order = sorted(rows, key=lambda r: r[0])
    sums = dict(zip([r[0] for r in order], np.cumsum([r[2] for r in order])))
    maxes = dict(zip([r[0] for r in order], np.maximum.accumulate([r[2] for r in order])))
    got = with_prefix(df, ["id"], "v", "s", "sum", partitions=5).collect()
    assert all(r.s == sums[r.id] for r in got)
    got = with_prefix(df, ["id"], "v", "m", "max", partitions=5).collect()
    assert all(r.m == maxes[r.id] for r in got)


def _runs_brute_force(rows):
    out = {}
    prev = None
    for rid, key, t, val in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if prev is None or prev[0] != key:
            run = 1
        elif prev[1] != val:
            run += 1
        out[rid] = run
        prev = (key, val)
    return out


def test_number_runs_across_partitions(spark):
    rng = random.Random(5)
    rows = []
    for i in range(2500):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 30)}"
        val = rng.choice(["a", "b", None])
        rows.append((i, key, i, val))
    df = records_source(spark, rows, "id long, key string, t long, val string")
    got = {r.id: r.run for r in number_runs(df, ["key"], ["t", "id"], ["val"], "run", partitions=9).collect()}
    assert got == _runs_brute_force(rows)


def test_spread_exact_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 1003, 1, 5)
    sizes = sorted(r.n_rows for r in task_sizes(spread_exact(df, 8)).collect())
    assert len(sizes) == 8 and sum(sizes) == 1003 and sizes[-1] - sizes[0] <= 1


def test_assign_and_pack_groups(spark):
    # Made up for the test: 17 files, listed in reverse.
    items = [(f"file-{i:02}", 100 - i) for i in reversed(range(17))]
    df = records_source(spark, items, "id string not null, size int not null")
    packed = {r.group_id: [it.id for it in r.items] for r in pack_groups(df, 5, ["id"], ["id", "size"]).collect()}
    assert packed == {g: [f"file-{i:02}" for i in range(17) if i % 5 == g] for g in range(5)}
    few = assign_groups(df.limit(3), 5, ["id"]).select("group_id").distinct().count()
    assert few == 3


def test_balanced_groups_compute_their_input_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def cost(i: int) -> int:
        rows.add(1)
        return i % 5

    costed = spark.range(1000).withColumn("cost", F.udf(cost, "long")("id")).repartition(4, "id").dropDuplicates(["id"])
    assert balanced_groups(costed, "cost", "id", 7).count() == 1000
    assert rows.value == 1000


def test_balanced_groups_match_the_item_by_item_greedy(spark):
    rng = random.Random(2)
    costs = [rng.choice([0, 7, 120, 475, 1460]) for _ in range(700)]
    ids = list(range(700))
    df = records_source(spark, list(zip(ids, costs)), "id long, cost long")
    got = {r.id: r.group_id for r in balanced_groups(df, "cost", "id", 13).collect()}
    assert got == greedy_one_by_one(costs, ids, 13)


def test_ordinal_is_independent_of_partitioning(spark):
    df = records_source(spark, _skewed_rows(800), "id long, k int, v int")
    a = {r.id: r.ordinal for r in with_ordinal(df.repartition(3), ["k", "id"], partitions=2).collect()}
    b = {r.id: r.ordinal for r in with_ordinal(df.repartition(11), ["k", "id"], partitions=13).collect()}
    assert a == b


def test_number_runs_with_timestamps_in_any_time_zone(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rng = random.Random(9)
    rows = [(i, "hot" if i % 2 else "k", i, base + dt.timedelta(hours=rng.choice([0, 1]))) for i in range(900)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = records_source(spark, rows, "id long, key string, t long, val timestamp")
        got = {r.id: r.run for r in number_runs(df, ["key"], ["t", "id"], ["val"], "run", partitions=6).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _runs_brute_force(rows)


def test_distinct_ordinal_numbers_copies_once(spark):
    rows = _skewed_rows(1200)
    copies = rows + rows[::7]
    df = records_source(spark, copies, "id long, k int, v int")
    out = with_ordinal(df, ["k", "id"], partitions=5, distinct=True).collect()
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert len(out) == len(rows) and {r.id: r.ordinal for r in out} == want


def test_equal_costs_take_turns_like_the_greedy():
    rng = random.Random(8)
    for _ in range(40):
        n, w = rng.randint(1, 9), rng.randint(1, 50)
        start = [rng.randint(0, 400) for _ in range(n)]
        totals, want = list(start), []
        for _ in range(150):
            g = min(range(n), key=lambda x: (totals[x], x))
            want.append(g)
            totals[g] += w
        assert assign_in_block(range(150), start, w).tolist() == want
