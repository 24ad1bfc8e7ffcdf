"""How many calls each job makes, and where its rows go."""

from __future__ import annotations

from sql_results import duck
from inflight.functions.service import md5_lookup
from inflight.plans import enrichment


def _counter(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(url):
        calls.add(1)
        return md5_lookup(url)

    return calls, counted


def test_preview_makes_at_most_k_calls(spark, small_dir):
    calls, counted = _counter(spark)
    out = enrichment.preview_enrichment(spark, small_dir, k=7, service=counted).collect()
    assert len(out) == 7 and calls.value <= 7


def test_filter_makes_no_call_outside_it(spark, small_dir):
    calls, counted = _counter(spark)
    out = enrichment.filter_then_enrich(spark, small_dir, service=counted).collect()
    assert calls.value == sum(r.url is not None for r in out)


def test_validation_loses_no_row(spark, small_dir, tmp_path):
    out = str(tmp_path / "validated")
    enrichment.validate_requests(spark, small_dir, output_path=out)
    work = spark.read.parquet(f"{out}/verdict=valid")
    quarantine = spark.read.parquet(f"{out}/verdict=quarantine")
    distinct = duck(small_dir).sql("SELECT count(DISTINCT request_id) FROM requests").fetchall()[0][0]
    assert work.count() + quarantine.count() == distinct
    assert quarantine.filter("reason IS NULL").count() == 0
    assert work.filter("reason IS NOT NULL").count() == 0
    assert set(work.columns) >= {"request_id", "url", "payload"}


def test_each_execution_group_runs_in_one_task(spark, small_dir):
    from pyspark import TaskContext

    def where(url):
        return str(TaskContext.get().partitionId())

    out = enrichment.execution_groups_run(spark, small_dir, n=5, service=where).collect()
    tasks = {}
    for r in out:
        tasks.setdefault(r.group_id, set()).add(r.result)
    assert len(tasks) == 5 and all(len(t) == 1 for t in tasks.values())
    assert len({next(iter(t)) for t in tasks.values()}) == 5


def test_retries_recall_only_unfinished_requests(spark, small_dir):
    from inflight.functions.service import flaky_lookup

    calls = spark.sparkContext.accumulator(0)

    def counted(request_id, url, attempt):
        calls.add(1)
        return flaky_lookup(request_id, url, attempt)

    out = enrichment.retry_until_done(spark, small_dir, service=counted).collect()
    assert calls.value == sum(r.attempts for r in out)


def test_daily_rerun_replaces_only_its_dates(spark, small_dir, tmp_path):
    import os
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    first, second = tmp_path / "all", tmp_path / "one_day"
    first.mkdir()
    second.mkdir()
    shutil.copy(os.path.join(small_dir, "requests.parquet"), first / "requests.parquet")
    table = pq.read_table(os.path.join(small_dir, "requests.parquet"))
    days = pc.strftime(table.column("ingested_at"), format="%Y-%m-%d")
    day = sorted(set(days.to_pylist()))[0]
    one_day = table.filter(pc.equal(days, day))
    pq.write_table(one_day.slice(0, one_day.num_rows // 2), second / "requests.parquet")
    out = str(tmp_path / "daily")
    before = {r.request_id: str(r.ingest_date) for r in enrichment.enrich_daily_partitions(spark, str(first), output_path=out).collect()}
    after = {r.request_id: str(r.ingest_date) for r in enrichment.enrich_daily_partitions(spark, str(second), output_path=out).collect()}
    kept = {k: v for k, v in before.items() if v != day}
    replaced = {k: v for k, v in after.items() if v == day}
    assert {k: v for k, v in after.items() if v != day} == kept
    assert set(replaced) == set(one_day.slice(0, one_day.num_rows // 2).column("request_id").to_pylist())


def _gauged_service():
    """A service that sleeps 5 ms and answers with the calls in flight in its process."""
    state: dict = {}

    def call(url):
        import threading
        import time

        lock = state.setdefault("lock", threading.Lock())
        with lock:
            state["now"] = state.get("now", 0) + 1
            seen = state["now"]
        time.sleep(0.005)
        with lock:
            state["now"] -= 1
        return str(seen)

    return call


def test_per_row_job_keeps_one_call_in_flight(spark, small_dir):
    out = enrichment.enrich_per_row(spark, small_dir, service=_gauged_service()).collect()
    assert max(int(r.result) for r in out if r.result is not None) == 1


def test_concurrent_job_keeps_max_workers_in_flight(spark, small_dir, tmp_path):
    out = enrichment.enrich_concurrent(
        spark, small_dir, service=_gauged_service(), max_workers=5, n_tasks=2,
        output_path=str(tmp_path / "out"),
    ).collect()
    assert max(int(r.result) for r in out if r.result is not None) == 5
