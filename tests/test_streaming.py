"""Streaming jobs over a table that arrives as several files, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from sql_results import assert_matches_sql, rows_of
from inflight.streaming import jobs


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Every file is a micro-batch of its own, as if it were large."""
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    monkeypatch.setattr(jobs, "LEARNING_BATCH_BYTES", 1)


def _split(src: str, dst: str, name: str, order: str, parts: int, repeat_every: int = 0) -> None:
    """Write table ``name`` of ``src`` as ``parts`` files in ``order``; with
    ``repeat_every``, later files also carry copies of earlier rows (redeliveries)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    table = table.sort_by([(order, "ascending")])
    folder = os.path.join(dst, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for p in range(parts):
        chunk = table.slice(p * step, step)
        if repeat_every and p > 0:
            earlier = table.slice(0, p * step)
            copies = earlier.take(list(range(0, earlier.num_rows, repeat_every)))
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, copies])
        pq.write_table(chunk, os.path.join(folder, f"part-{p:03d}.parquet"))


def _with_views(tmp: str, small_dir: str) -> None:
    for name in ("endpoints", "result_cache"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(tmp, f"{name}.parquet"))


def _with_views_of_other_tables(tmp: str, small_dir: str, streamed: str) -> None:
    os.makedirs(tmp)
    for name in {"endpoints", "result_cache", "requests", "call_log"} - {streamed}:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(tmp, f"{name}.parquet"))


def test_stream_enrich_survives_restarts(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 4, repeat_every=7)
    root = str(tmp_path / "job")
    first = jobs.stream_enrich_requests(spark, base, root=root)
    assert_matches_sql(first, jobs.STREAM_ENRICH_SQL, small_dir)
    again = jobs.stream_enrich_requests(spark, base, root=root)
    assert rows_of(again.collect()) == rows_of(first.collect())


def test_stream_late_requests_routes_each_request_once(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 3, repeat_every=5)
    out = jobs.stream_late_requests(spark, base, root=str(tmp_path / "job"))
    assert_matches_sql(out, jobs.STREAM_LATE_SQL, small_dir)


def test_stream_call_metrics_in_log_order(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "call_log", "logged_at", 4, repeat_every=11)
    out = jobs.stream_call_metrics(spark, base, root=str(tmp_path / "job"))
    assert_matches_sql(out, jobs.STREAM_CALL_METRICS_SQL, small_dir)


def test_stream_longest_call_and_cache_upsert(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "call_log", "logged_at", 3, repeat_every=9)
    assert_matches_sql(
        jobs.stream_longest_call(spark, base, root=str(tmp_path / "a")), jobs.STREAM_LONGEST_CALL_SQL, small_dir
    )
    root = str(tmp_path / "b")
    cached = jobs.stream_cache_upsert(spark, base, root=root)
    assert_matches_sql(cached, jobs.STREAM_CACHE_UPSERT_SQL, small_dir)
    replay = jobs.stream_cache_upsert(spark, base, root=root)
    assert rows_of(replay.collect()) == rows_of(cached.collect())



def test_stream_picks_up_new_files_once(spark, small_dir, tmp_path):
    import pyarrow as pa

    stage = str(tmp_path / "stage")
    _split(small_dir, stage, "requests", "ingested_at", 3)
    parts = sorted(os.listdir(os.path.join(stage, "requests.parquet")))
    base = str(tmp_path / "in")
    folder = os.path.join(base, "requests.parquet")
    os.makedirs(folder)
    for name in parts[:-1]:
        shutil.copy(os.path.join(stage, "requests.parquet", name), os.path.join(folder, name))
    root = str(tmp_path / "job")
    first = jobs.stream_enrich_requests(spark, base, root=root).count()
    # The last part arrives later, together with redeliveries of earlier rows.
    late = pq.read_table(os.path.join(stage, "requests.parquet", parts[-1]))
    earlier = pq.read_table(os.path.join(folder, parts[0]))
    pq.write_table(pa.concat_tables([late, earlier.slice(0, 20)]), os.path.join(folder, "part-late.parquet"))
    final = jobs.stream_enrich_requests(spark, base, root=root)
    assert first < final.count()
    assert_matches_sql(final, jobs.STREAM_ENRICH_SQL, small_dir)


def test_stream_call_metrics_append_emits_closed_windows_once(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "call_log", "logged_at", 4)
    closed = jobs.stream_call_metrics(spark, base, root=str(tmp_path / "job"), output_mode="append").collect()
    full = {(r.endpoint_id, r.window_start): r for r in jobs.stream_call_metrics(spark, base, root=str(tmp_path / "u")).collect()}
    keys = [(r.endpoint_id, r.window_start) for r in closed]
    assert len(keys) == len(set(keys)) and 0 < len(keys) <= len(full)
    assert all(full[k] == r for k, r in zip(keys, closed))


def test_late_routing_puts_each_request_in_one_output(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 3, repeat_every=4)
    root = str(tmp_path / "job")
    jobs.stream_late_requests(spark, base, root=root)
    stored = spark.read.parquet(f"{root}/output")
    main = {r.request_id for r in stored.filter("route = 'main'").select("request_id").collect()}
    side = {r.request_id for r in stored.filter("route = 'side'").select("request_id").collect()}
    n = duckdb.sql(f"SELECT count(DISTINCT request_id) FROM '{small_dir}/requests.parquet'").fetchall()[0][0]
    assert not main & side and len(main) + len(side) == n
    assert stored.count() == n


def test_replayed_micro_batch_leaves_cache_unchanged(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "call_log", "logged_at", 3)
    root = str(tmp_path / "job")
    first = rows_of(jobs.stream_cache_upsert(spark, base, root=root).collect())
    # A stop after the last batch was written but before it was committed:
    # drop that batch's commit marker from this run's own checkpoint.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = rows_of(jobs.stream_cache_upsert(spark, base, root=root).collect())
    assert replayed == first
    assert os.path.exists(os.path.join(commits, last))


def test_replayed_micro_batch_adds_no_enriched_rows(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 3, repeat_every=9)
    root = str(tmp_path / "job")
    first = rows_of(jobs.stream_enrich_requests(spark, base, root=root).collect())
    # A stop after the last batch reached the sink but before it was committed.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = rows_of(jobs.stream_enrich_requests(spark, base, root=root).collect())
    assert replayed == first


def test_cached_stream_restart_changes_nothing(spark, small_dir, tmp_path):
    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 2)
    _with_views(base, small_dir)
    root = str(tmp_path / "job")
    first = rows_of(jobs.stream_enrich_cached(spark, base, root=root).collect())
    again = rows_of(jobs.stream_enrich_cached(spark, base, root=root).collect())
    assert again == first


def _arrivals(small_dir: str, base: str, name: str, order: str, arrival: list[int]) -> None:
    """Write ``name`` as one file per entry of ``arrival``, delivered in that order."""
    _split(small_dir, base, name, order, len(arrival))
    folder = os.path.join(base, f"{name}.parquet")
    for place, part in enumerate(arrival):
        os.utime(os.path.join(folder, f"part-{part:03d}.parquet"), (1_700_000_000 + place,) * 2)


@pytest.mark.parametrize("arrival", [[0, 1, 2, 3], [3, 2, 1, 0], [2, 0, 3, 1]])
def test_results_do_not_depend_on_the_order_of_files(spark, small_dir, tmp_path, arrival):
    base = str(tmp_path / "in")
    _arrivals(small_dir, base, "call_log", "logged_at", arrival)
    _arrivals(small_dir, base, "requests", "ingested_at", arrival)
    _with_views(base, small_dir)
    for job, sql in (
        (jobs.stream_longest_call, jobs.STREAM_LONGEST_CALL_SQL),
        (jobs.stream_cache_upsert, jobs.STREAM_CACHE_UPSERT_SQL),
        (jobs.stream_late_requests, jobs.STREAM_LATE_SQL),
    ):
        assert_matches_sql(job(spark, base, root=str(tmp_path / job.__name__)), sql, small_dir)
    enriched = jobs.stream_enrich_cached(spark, base, root=str(tmp_path / "cached"))
    ids = {r[0] for r in pq.read_table(os.path.join(small_dir, "requests.parquet"), columns=["request_id"]).to_pandas().itertuples(index=False)}
    assert sorted(r.request_id for r in enriched.collect()) == sorted(ids)


def test_call_logged_at_the_limit_counts(spark, tmp_path):
    """A call that starts early in its minute may be logged until 10 minutes after the minute's end."""
    from inflight.sources.tables import CALL_LOG

    at = lambda text: dt.datetime.fromisoformat(f"2026-03-02T{text}+00:00")
    calls = [(1, "10:00:20", "10:00:30"), (2, "10:10:40", "10:10:45"), (3, "10:00:10", "10:10:50"), (4, "10:00:15", "10:11:10")]
    folder = tmp_path / "in" / "call_log.parquet"
    for place, (call_id, started, logged) in enumerate(calls):
        row = {f.name: None for f in CALL_LOG} | {"call_id": call_id, "endpoint_id": 1, "started_at": at(started), "logged_at": at(logged)}
        part = str(tmp_path / f"part{place}")
        spark.createDataFrame([tuple(row.values())], CALL_LOG).coalesce(1).write.parquet(part)
        folder.mkdir(parents=True, exist_ok=True)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        shutil.copy(os.path.join(part, file), folder / f"{place}.parquet")
        os.utime(folder / f"{place}.parquet", (1_700_000_000 + place,) * 2)
    out = jobs.stream_call_metrics(spark, str(tmp_path / "in"), root=str(tmp_path / "job")).collect()
    assert {r.window_start.minute: r.n_calls for r in out} == {0: 2, 10: 1}


def test_cached_enrichment_starts_with_a_batch_without_calls(spark, small_dir, tmp_path):
    import pyarrow as pa

    base = str(tmp_path / "in")
    _split(small_dir, base, "requests", "ingested_at", 1)
    _with_views(base, small_dir)
    table = pq.read_table(os.path.join(base, "requests.parquet", "part-000.parquet"))
    url = table.schema.get_field_index("url")
    first = table.slice(0, 5).set_column(url, "url", pa.nulls(5, table.schema.field(url).type))
    folder = os.path.join(base, "requests.parquet")
    pq.write_table(first, os.path.join(folder, "part-000.parquet"))
    pq.write_table(table.slice(5), os.path.join(folder, "part-001.parquet"))
    os.utime(os.path.join(folder, "part-000.parquet"), (1_700_000_000,) * 2)
    out = jobs.stream_enrich_cached(spark, base, root=str(tmp_path / "job"))
    assert out.count() == len(set(table["request_id"].to_pylist()))


@pytest.mark.parametrize(("job", "table", "order"), [
    ("stream_longest_call", "call_log", "logged_at"),
    ("stream_call_metrics", "call_log", "logged_at"),
    ("stream_late_requests", "requests", "ingested_at"),
    ("stream_enrich_requests", "requests", "ingested_at"),
    ("stream_enrich_cached", "requests", "ingested_at"),
    ("stream_unanswered_requests", "requests", "ingested_at"),
])
def test_many_small_files_make_few_micro_batches(spark, small_dir, tmp_path, monkeypatch, job, table, order):
    monkeypatch.undo()
    base, root = str(tmp_path / "in"), str(tmp_path / "job")
    _with_views_of_other_tables(base, small_dir, table)
    _split(small_dir, base, table, order, 6)
    getattr(jobs, job)(spark, base, root=root)
    read = [b for b in os.listdir(os.path.join(root, "checkpoint", "sources", "0")) if b.isdigit()]
    assert len(read) == 1


def test_cached_enrichment_calls_each_miss_once(spark, small_dir, tmp_path):
    base, calls = str(tmp_path / "in"), tmp_path / "calls"
    calls.mkdir()
    _split(small_dir, base, "requests", "ingested_at", 2)
    _with_views(base, small_dir)
    folder = str(calls)

    def counted(url: str) -> str:
        with tempfile.NamedTemporaryFile(dir=folder, delete=False):
            return url

    rows = jobs.stream_enrich_cached(spark, base, counted, root=str(tmp_path / "job")).collect()
    assert len(os.listdir(calls)) == sum(not r.from_cache and r.result is not None for r in rows)
