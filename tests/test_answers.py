"""Answers in bulk and as JSON; the rest of the answer jobs is compared with SQL in test_jobs."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from sql_results import duck, rows_of
from inflight.plans import answers

# Texts made up for the test.
GOOD = '{"ref": "a\\u00e9", "score": 3, "label": "", "note": "x", "more": [1]}'


def test_reads_fields_and_resolves_escapes():
    assert answers.read_answer(GOOD) == {"ref": "aé", "score": 3.0, "label": "", "note": "x"}


@pytest.mark.parametrize(
    "text",
    ["", "null", "[]", GOOD[:-1], GOOD + "x", GOOD.replace("3", "NaN"), GOOD.replace("3", "true"), GOOD.replace("3", '"3"'),
     GOOD.replace('"x"', "null"), GOOD.replace("ref", "Ref"), GOOD.replace("00e9", "d800"), "[" * 100_000],
)
def test_refuses_what_is_not_a_full_answer(text):
    assert answers.read_answer(text) is None


def test_every_answered_request_lands_in_one_table(spark, small_dir, tmp_path):
    got = answers.typed_answers(spark, small_dir, output_path=str(tmp_path / "out")).collect()
    want = duck(small_dir).sql(
        "SELECT request_id, arg_max({'c': call_id, 'r': response}, (started_at, call_id)) AS x FROM call_log "
        "WHERE finished_at IS NOT NULL AND status BETWEEN 200 AND 299 GROUP BY request_id"
    ).fetchall()
    expected = []
    for request_id, call in want:
        fields = answers.read_answer(call["r"]) if call["r"] is not None else None
        values = tuple((fields or {}).get(k) for k in ("ref", "score", "label", "note"))
        expected.append((request_id, call["c"], *values, fields is not None))
    assert rows_of(got) == rows_of(expected)
    typed = spark.read.parquet(str(tmp_path / "out" / "verdict=typed")).count()
    assert typed == sum(r.readable for r in got)


@pytest.mark.parametrize("max_bytes", [64_000, 700])
def test_bulk_calls_keep_their_limits(spark, small_dir, max_bytes):
    calls = spark.sparkContext.accumulator(0)

    def service(urls):
        calls.add(1)
        return answers.bulk_lookup(urls)

    got = answers.enrich_bulk(spark, small_dir, service=service, max_bytes=max_bytes).collect()
    con = duck(small_dir)
    assert rows_of((r.request_id, r.endpoint_id, r.result) for r in got) == rows_of(con.sql(answers.BULK_SQL).fetchall())
    urls = dict(con.sql("SELECT DISTINCT request_id, url FROM requests").fetchall())
    bulks, endpoints = defaultdict(list), defaultdict(list)
    for r in got:
        assert (r.bulk_id is None) == (urls[r.request_id] is None)
        if r.bulk_id is not None:
            bulks[r.bulk_id].append(r)
            endpoints[r.endpoint_id].append(r)
    assert calls.value == len(bulks)
    for rows in bulks.values():
        assert len({r.endpoint_id for r in rows}) == 1 and len(rows) <= 100
        assert len(rows) == 1 or sum(len(urls[r.request_id].encode()) for r in rows) <= max_bytes
    for rows in endpoints.values():
        size = sum(len(urls[r.request_id].encode()) for r in rows)
        assert len({r.bulk_id for r in rows}) <= math.floor(2 * (len(rows) / 100 + size / max_bytes) + 1)
