"""Services that are down, answer later, refer to further records or deliver files, all made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import os
import time
from collections import Counter, defaultdict

import pytest

from sql_results import duck
from inflight.functions.service import CallFailed, PartlyDown, TicketService, file_pieces, md5_lookup, referring_lookup
from inflight.operators.outages import Call, OutageCalls
from inflight.plans.downloads import download_files
from inflight.plans.references import follow_references
from inflight.plans.tickets import enrich_async_jobs


def test_other_services_go_on_during_an_outage():
    service = PartlyDown({1: 1.0, 2: float("inf")}, fail_s=0.05)
    calls = [Call(i % 4, i, (i % 4, str(i))) for i in range(400)]
    outcomes = list(OutageCalls(service, 8, give_up_s=2.0, pause_s=0.1, max_waiting=1000).run(calls))
    assert sorted(o.key for o in outcomes) == list(range(400))
    order = [o.key % 4 for o in outcomes]
    assert set(order[:190]) == {0, 3}  # nobody waited for the services that are down
    for o in outcomes:
        assert (o.answered, o.result) == ((False, None) if o.key % 4 == 2 else (True, md5_lookup(str(o.key))))
    failed = Counter()
    for o in outcomes:
        failed[o.key % 4] += o.n_failed
    assert failed[0] == failed[3] == 0 and 1 <= failed[1] <= 10 and 2 <= failed[2] <= 20


def test_few_rows_may_wait():
    service = PartlyDown({1: 0.5}, fail_s=0.01)
    calls = [Call(int(i < 50), i, (int(i < 50), str(i))) for i in range(100)]
    outcomes = list(OutageCalls(service, 4, give_up_s=5.0, pause_s=0.05, max_waiting=3).run(calls))
    assert {o.key: o.result for o in outcomes} == {i: md5_lookup(str(i)) for i in range(100)}


def test_a_service_that_fails_in_the_middle():
    seen = Counter()

    def service(name: str) -> str:
        seen[name] += 1
        if name == "7" and seen[name] < 3:
            raise CallFailed(name)
        return name

    outcomes = list(OutageCalls(service, 4, pause_s=0.01).run(Call("s", i, (str(i),)) for i in range(20)))
    assert {o.key: (o.result, o.n_failed) for o in outcomes} == {i: (str(i), 2 if i == 7 else 0) for i in range(20)}
    with pytest.raises(ZeroDivisionError):
        list(OutageCalls(lambda x: 1 / x, 4).run([Call("s", 0, (0,))]))
    assert list(OutageCalls(service, 4).run([])) == []


def test_follow_references(spark, small_dir, tmp_path):
    def service(item: str) -> tuple[str, list[str]]:
        with open(tmp_path / "calls", "a") as log:
            log.write(f"{md5_lookup(item)}\n")
        answer, names = referring_lookup(item)
        return answer, [name[:3] for name in names] + [item, None]  # some 4,000 items, each naming itself too

    distance = {url: 0 for (url,) in duck(small_dir).sql("SELECT DISTINCT url FROM requests WHERE url IS NOT NULL").fetchall()}
    latest = list(distance)
    while latest:
        named = {name[:3] for item in latest for name in referring_lookup(item)[1]}
        latest = [name for name in named if name not in distance]
        distance.update(dict.fromkeys(latest, max(distance.values()) + 1))
    rows = follow_references(spark, small_dir, service).collect()
    assert {r.item: (r.distance, r.answer) for r in rows} == {item: (d, md5_lookup(item)) for item, d in distance.items()}
    assert len(rows) == len(distance)
    calls = Counter((tmp_path / "calls").read_text().split())
    assert set(calls.values()) == {1} and len(calls) == len(distance)


def test_enrich_async_jobs_and_restart(spark, small_dir, tmp_path):
    class Counted(TicketService):
        def submit(self, request_id: int, url: str) -> str:
            with open(tmp_path / "submitted", "a") as log:
                log.write(f"{request_id}\n")
            return super().submit(request_id, url)

    want = dict(duck(small_dir).sql("SELECT DISTINCT request_id, md5(url) FROM requests").fetchall())
    began = time.time()
    for _ in range(2):  # the second run finds all tickets
        rows = enrich_async_jobs(spark, small_dir, Counted(), store_path=str(tmp_path / "tickets")).collect()
        assert {r.request_id: r.result for r in rows} == want and len(rows) == len(want)
        answered = [r for r in rows if r.result is not None]
        assert all(1 + r.request_id % 4 <= r.waited_s <= time.time() - began for r in answered)
        assert len({r.ticket for r in answered}) == len(answered)
        assert all(r.ticket is None and r.waited_s is None for r in rows if r.result is None)
    submitted = (tmp_path / "submitted").read_text().split()
    assert sorted(map(int, submitted)) == sorted(i for i, result in want.items() if result is not None)


def test_download_files_and_rerun(spark, tmp_path):
    contents = {1: "<p>a</p>", 2: "", 3: None, 4: "<p>a</p>", 5: "é" * 100_000, 6: "fails once"}
    (tmp_path / "tables").mkdir()
    out = tmp_path / "out"

    def service(content: str):
        with open(tmp_path / "calls", "a") as log:
            log.write("call\n")
        yield from file_pieces(content)
        if content == "fails once" and not os.path.exists(tmp_path / "failed"):
            open(tmp_path / "failed", "w").close()
            raise CallFailed(content)

    spark.createDataFrame(list(contents.items()), "page_id long, html string").write.parquet(str(tmp_path / "tables" / "pages.parquet"))
    with pytest.raises(Exception, match="fails once"):
        download_files(spark, str(tmp_path / "tables"), service, output_path=str(out))
    for _ in range(2):
        rows = {r.page_id: r for r in download_files(spark, str(tmp_path / "tables"), service, output_path=str(out)).collect()}
        assert rows.keys() == contents.keys()
        for page_id, content in contents.items():
            row = rows[page_id]
            if content is None:
                assert (row.n_bytes, row.sha256, row.path) == (None, None, None)
            else:
                stored = (out / row.path).read_bytes()
                assert stored == content.encode() and len(stored) == row.n_bytes
                assert hashlib.sha256(stored).hexdigest() == row.sha256
        files = [f for _, _, names in os.walk(out / "files") for f in names if not f.endswith(".crc")]
        assert len(files) == 4 and sorted(os.listdir(out)) == ["files", "manifest"]
        n_calls = len((tmp_path / "calls").read_text().split())
    assert n_calls == len((tmp_path / "calls").read_text().split()) <= 10
