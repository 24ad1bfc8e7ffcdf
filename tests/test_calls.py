"""Call operators: alignment, nulls, errors, batching and real concurrency."""

from __future__ import annotations

import sys
import threading
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from inflight.functions.service import md5_lookup, nominal_duration
from inflight.operators.calls import (
    call_concurrent,
    call_groups,
    call_keyed,
    call_per_row,
    call_timed,
)
from inflight.operators.columns import batch_context, increment
from inflight.operators.metrics import longest_call
from inflight.sources.tables import id_range, records_source

# Functions below run on the executors; ship them with the pickled closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE: dict = {}


def _gauge():
    state = _STATE.get("gauge")
    if state is None:
        state = _STATE.setdefault("gauge", {"lock": threading.Lock(), "now": 0})
    return state


def in_flight_sleep(x: int) -> int:
    """Sleeps 20 ms and reports how many calls of this process were in flight."""
    g = _gauge()
    with g["lock"]:
        g["now"] += 1
        seen = g["now"]
    time.sleep(0.02)
    with g["lock"]:
        g["now"] -= 1
    return seen


def barrier_call(x: int) -> int:
    """Returns only once 8 calls wait together: proves they overlap."""
    b = _STATE.get("barrier")
    if b is None:
        b = _STATE.setdefault("barrier", threading.Barrier(8, timeout=20))
    b.wait()
    return x


def reverse_sleep(x: int) -> int:
    """Earlier inputs finish last."""
    time.sleep(max(0.0, (40 - x) * 0.002))
    return x * 10


def counter_call(x: int) -> int:
    """Answers differently on every call (a per-process counter)."""
    lock = _STATE.setdefault("counter_lock", threading.Lock())
    with lock:
        _STATE["n"] = _STATE.get("n", 0) + 1
        return _STATE["n"] * 1000 + x


def identity(x):
    return x


def fail_on_seven(x: int) -> int:
    if x == 7:
        raise ValueError("service refused 7")
    return x


def test_fixture_longest_call(spark):
    # 99 row ids, nominal 3..5 second durations: the longest call is 5.
    df = id_range(spark, 1, 100)
    timed = call_per_row(df, nominal_duration, "row_id", "run_time", "int")
    assert longest_call(timed, "run_time").collect()[0]["longest_time"] == 5


def test_fixture_durations_concurrent_equal_per_row(spark):
    df = id_range(spark, 1, 201).repartition(8)
    a = call_concurrent(df, nominal_duration, "row_id", "duration", "int", max_workers=100)
    b = call_per_row(df, nominal_duration, "row_id", "duration", "int")
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.duration for r in a.collect()} == {3, 4, 5}


def test_increment_truncates(spark):
    df = records_source(spark, [(1.0,), (2.0,), (3.0,), (4.0,), (1.5,), (-2.5,), (None,)], "v double")
    got = [r.v2 for r in df.select(increment("v").alias("v2")).collect()]
    assert got == [2, 3, 4, 5, 2, -1, None]


def test_batch_context_lists_the_whole_batch(spark):
    df = records_source(spark, [(i, f"w{i}") for i in range(10)], "k int, v string")
    out = {r.k: r.v2 for r in batch_context(df, "v", 4, ["k"], "v2").collect()}
    assert out[0] == "w0_mutated w0 w1 w2 w3"
    assert out[9] == "w9_mutated w8 w9"


def test_batch_context_nulls(spark):
    df = records_source(spark, [(1, "a"), (2, None), (3, "b"), (4, "")], "k int, v string")
    out = {r.k: r.v2 for r in batch_context(df, "v", 4, ["k"], "v2").collect()}
    assert out == {1: "a_mutated a b ", 2: None, 3: "b_mutated a b ", 4: "_mutated a b "}


def test_null_input_makes_no_call(spark):
    df = records_source(spark, [(1,), (None,), (3,)], "x long")
    out = call_concurrent(df, fail_on_seven, "x", "y", "long").collect()
    assert sorted((r.x, r.y) for r in out if r.x is not None) == [(1, 1), (3, 3)]
    assert [r.y for r in out if r.x is None] == [None]
    row = call_per_row(df, fail_on_seven, "x", "y", "long").filter(F.col("x").isNull()).collect()
    assert row[0].y is None


def test_empty_table_keeps_schema(spark):
    df = records_source(spark, [], "x long, url string")
    out = call_concurrent(df, md5_lookup, "url", "r", "string")
    assert out.columns == ["x", "url", "r"] and out.count() == 0
    assert longest_call(call_per_row(df, nominal_duration, "x", "d", "int"), "d").collect()[0][0] is None


def test_large_ids_arrive_exact(spark):
    big = 2**53 + 1
    df = records_source(spark, [(big,), (None,)], "x long").coalesce(1)
    out = call_concurrent(df, identity, "x", "y", "long").collect()
    assert sorted((r.y for r in out if r.y is not None)) == [big]


def test_duplicates_keep_their_own_answers(spark):
    df = records_source(spark, [(5,)] * 50, "x long").coalesce(1)
    answers = [r.y for r in call_concurrent(df, counter_call, "x", "y", "long", max_workers=8).collect()]
    assert len(set(answers)) == 50


def test_results_stay_aligned_when_early_rows_finish_last(spark):
    df = id_range(spark, 0, 40, 1)
    out = call_concurrent(df, reverse_sleep, "row_id", "y", "long", max_workers=40).collect()
    assert all(r.y == r.row_id * 10 for r in out)


def test_error_fails_the_job_with_its_message(spark):
    df = id_range(spark, 1, 20, 2)
    with pytest.raises(Exception, match="service refused 7"):
        call_concurrent(df, fail_on_seven, "row_id", "y", "long").collect()


def test_many_batches_lose_no_row(spark):
    df = id_range(spark, 0, 25_000, 1)
    out = call_concurrent(df, identity, "row_id", "y", "long", max_workers=16)
    assert out.filter(F.col("y") == F.col("row_id")).count() == 25_000


def test_calls_overlap_within_one_task(spark):
    df = id_range(spark, 0, 8, 1)
    assert call_concurrent(df, barrier_call, "row_id", "y", "long", max_workers=8).count() == 8


def test_in_flight_never_exceeds_max_workers(spark):
    df = id_range(spark, 0, 400, 2)
    seen = [r.y for r in call_concurrent(df, in_flight_sleep, "row_id", "y", "long", max_workers=6).collect()]
    assert max(seen) <= 6
    assert max(seen) == 6


def test_per_row_makes_one_call_at_a_time(spark):
    df = id_range(spark, 0, 40, 2)
    seen = [r.y for r in call_per_row(df, in_flight_sleep, "row_id", "y", "long").collect()]
    assert max(seen) == 1


def test_keyed_and_timed(spark):
    # Made-up request URLs for the test.
    df = records_source(spark, [("a",), (None,), ("b",)], "url string")
    keyed = {r.url: r.call for r in call_keyed(df, md5_lookup, "url", "call", "string").collect()}
    assert keyed["a"].request == "a" and keyed["a"].result == md5_lookup("a")
    assert keyed[None] is not None and keyed[None].request is None and keyed[None].result is None

    def slow_lookup(u):
        time.sleep(0.01)
        return md5_lookup(u)

    t0 = time.time()
    timed = call_timed(df, slow_lookup, "url", "r", "string").collect()
    wall = time.time() - t0
    for r in timed:
        if r.url is None:
            assert r.r is None and r.elapsed_s is None
        else:
            assert r.r == md5_lookup(r.url) and 0.009 <= r.elapsed_s <= wall


def test_each_group_runs_in_one_task(spark):
    from pyspark import TaskContext

    def where(x):
        return TaskContext.get().partitionId()

    df = id_range(spark, 0, 23).withColumn("g", F.pmod("row_id", F.lit(5)).cast("int"))
    out = call_groups(df, where, "row_id", "task", "int", "g", 5).collect()
    tasks_per_group = {}
    for r in out:
        tasks_per_group.setdefault(r.g, set()).add(r.task)
    assert all(len(t) == 1 for t in tasks_per_group.values())
    assert len({next(iter(t)) for t in tasks_per_group.values()}) == 5


@settings(max_examples=6, deadline=None)
@given(st.integers(1, 6), st.integers(1, 24), st.sampled_from([7, 64, 10_000]))
def test_per_row_concurrent_and_groups_agree(spark, partitions, workers, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        df = id_range(spark, 0, 300, partitions).withColumn("g", F.pmod("row_id", F.lit(4)).cast("int"))
        a = call_per_row(df, nominal_duration, "row_id", "d", "int").collect()
        b = call_concurrent(df, nominal_duration, "row_id", "d", "int", max_workers=workers).collect()
        c = call_groups(df, nominal_duration, "row_id", "d", "int", "g", 4, max_workers=workers).collect()
        assert sorted(a) == sorted(b) == sorted(c)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_filter_on_result_makes_each_call_once(spark, tmp_path):
    from inflight.operators.sinks import materialize

    calls = spark.sparkContext.accumulator(0)

    def counted(x):
        calls.add(1)
        return x % 2

    df = id_range(spark, 0, 250, 4)
    called = call_concurrent(df, counted, "row_id", "odd", "long")
    assert called.filter(F.col("odd") == 1).count() == 125
    assert calls.value == 250
    stored = materialize(called, str(tmp_path / "stored"))
    before = calls.value
    stored.filter(F.col("odd") == 0).count()
    stored.collect()
    assert calls.value == before


def test_null_in_non_nullable_field_raises(spark):
    with pytest.raises(Exception):
        records_source(spark, [("a", None)], "id string not null, url string not null").collect()


def test_error_cancels_queued_calls(spark, tmp_path):
    log = str(tmp_path / "calls.log")

    def first_fails(x):
        with open(log, "a") as f:
            f.write(f"{x}\n")
        if x == 0:
            raise ValueError("first call failed")
        time.sleep(0.05)
        return x

    df = id_range(spark, 0, 400, 1)
    with pytest.raises(Exception, match="first call failed"):
        call_concurrent(df, first_fails, "row_id", "y", "long", max_workers=2).collect()
    with open(log) as f:
        made = len(f.read().split())
    assert made < 50
