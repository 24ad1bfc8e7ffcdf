"""Jobs that continue earlier work also run when nothing is left to do."""

from __future__ import annotations

import os
import shutil
import sys
import threading
import time

import pytest
from pyspark import cloudpickle
from inflight.operators.pool import ordered_calls
from inflight.plans import enrichment

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refuse(url: str) -> str:
    raise AssertionError(f"called {url}")


def _copy(small_dir: str, base: str, *names: str) -> None:
    os.makedirs(base)
    for name in names:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), base)


def test_resume_when_every_request_is_answered(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _copy(small_dir, base, "call_log")
    answered = spark.read.parquet(f"{small_dir}/call_log.parquet").where("status = 200 AND finished_at IS NOT NULL")
    requests = spark.read.parquet(f"{small_dir}/requests.parquet").join(answered, "request_id", "left_semi")
    requests.write.parquet(f"{base}/requests.parquet")
    out = enrichment.resume_enrichment(spark, base, refuse, store_path=str(tmp_path / "store"))
    assert {r.source for r in out.collect()} == {"log"}


def test_next_batch_starts_while_one_call_is_slow():
    later = threading.Event()

    def service(batch: int, row: int) -> int:
        if (batch, row) == (0, 0):
            assert later.wait(20)
        if batch == 1:
            later.set()
        return row

    results = list(ordered_calls(([(b, i) for i in range(10_000)] for b in range(3)), service, 8))
    assert [len(r) for r in results] == [10_000] * 3


def test_read_ahead_stays_bounded():
    read = []

    def batches():
        for b in range(20):
            read.append(b)
            yield [(b,)] * 900

    for done, _ in enumerate(ordered_calls(batches(), lambda b: time.sleep(0) or b, 4, max_queued=1000)):
        assert len(read) <= done + 4


@pytest.mark.parametrize("n_tasks", [6])
def test_per_row_calls_run_in_every_task(spark, small_dir, n_tasks):
    def task(_: str) -> int:
        from pyspark import TaskContext

        return TaskContext.get().partitionId()

    out = enrichment.enrich_per_row(spark, small_dir, lambda url: str(task(url)), n_tasks=n_tasks)
    assert {r.result for r in out.where("url IS NOT NULL").collect()} == {str(i) for i in range(n_tasks)}
