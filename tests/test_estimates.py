"""Jobs without an exact SQL statement, checked against brute force or
held-out accuracy on the test tables."""

from __future__ import annotations

import math
import os

import numpy as np

from sql_results import data_root, duck
from inflight.functions.service import md5_lookup
from inflight.plans import calllog, enrichment, models

_FINISHED = """WITH c AS (SELECT DISTINCT * FROM call_log)
SELECT call_id, request_id, endpoint_id, status,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1000.0 AS lat
FROM c WHERE finished_at IS NOT NULL"""


def test_latency_quantiles_within_rank_error(spark, mid_dir):
    got = calllog.latency_quantiles_approx(spark, mid_dir).collect()
    lat = duck(mid_dir).sql(_FINISHED).df()
    assert len(got) == lat.endpoint_id.nunique(dropna=False)
    for row in got:
        if row.endpoint_id is None:
            vals = np.sort(lat[lat.endpoint_id.isna()].lat.values)
        else:
            vals = np.sort(lat[lat.endpoint_id == row.endpoint_id].lat.values)
        m = len(vals)
        assert row.n_finished == m
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            positions = np.nonzero(np.isclose(vals, v))[0] + 1
            assert len(positions), "the estimate is one of the group's values"
            assert min(abs(positions - math.ceil(q * m))) <= 0.01 * m


def _test_calls(spark, sf_dir):
    return duck(sf_dir).sql(_FINISHED).df()


def test_latency_model_beats_endpoint_median(spark, mid_dir):
    pred = models.latency_model(spark, mid_dir).toPandas()
    calls = _test_calls(spark, mid_dir)
    ok = calls[(calls.status >= 200) & (calls.status <= 299)]
    train, test = ok[ok.request_id % 10 != 0], ok[ok.request_id % 10 == 0]
    med = train.groupby(train.endpoint_id.fillna(-1)).lat.median()
    base = test.endpoint_id.fillna(-1).map(med).fillna(train.lat.median())
    joined = test.assign(base=base.values).merge(pred, on="call_id")
    assert len(joined) == len(test) and (joined.predicted_ms > 0).all()
    truth = np.log(np.maximum(joined.lat, 1))
    model_err = np.mean(np.abs(np.log(joined.predicted_ms) - truth))
    base_err = np.mean(np.abs(np.log(np.maximum(joined.base, 1)) - truth))
    assert model_err < base_err


def test_failure_model_beats_constant_rate(spark, mid_dir):
    pred = models.failure_model(spark, mid_dir).toPandas()
    calls = _test_calls(spark, mid_dir)
    calls["failed"] = (calls.status.isna() | (calls.status < 200) | (calls.status > 299)).astype(int)
    train, test = calls[calls.request_id % 10 != 0], calls[calls.request_id % 10 == 0]
    rate = train.failed.mean()
    joined = test.merge(pred, on="call_id")
    assert len(joined) == len(test) and joined.p_fail.between(0, 1).all()
    p = np.clip(joined.p_fail, 1e-9, 1 - 1e-9)
    loss = -np.mean(joined.failed * np.log(p) + (1 - joined.failed) * np.log(1 - p))
    base = -np.mean(joined.failed * np.log(rate) + (1 - joined.failed) * np.log(1 - rate))
    assert loss < base


def test_keyed_timed_and_packed_jobs(spark, small_dir):
    urls = dict(duck(small_dir).sql("SELECT DISTINCT request_id, url FROM requests").fetchall())
    keyed = enrichment.call_keyed_job(spark, small_dir).collect()
    assert len(keyed) == len(urls)
    for r in keyed:
        assert r.call is not None and r.call.request == urls[r.request_id]
        assert r.call.result == (None if urls[r.request_id] is None else md5_lookup(urls[r.request_id]))
    timed = enrichment.call_timed_job(spark, small_dir).collect()
    assert len(timed) == len(urls)
    assert all((r.elapsed_s is None) == (urls[r.request_id] is None) for r in timed)
    assert all(r.elapsed_s is None or r.elapsed_s >= 0.009 for r in timed)
    packed = enrichment.pack_execution_groups(spark, small_dir).collect()
    items = sorted((it.url, it.request_id) for g in packed for it in g.items)
    assert items == sorted((u, i) for i, u in urls.items() if u is not None)
    sizes = [g.n_items for g in packed]
    assert max(sizes) - min(sizes) <= 1
    for g in packed:
        assert all(it.ordinal % 5 == (g.group_id + 1) % 5 for it in g.items)
        assert [it.ordinal for it in g.items] == sorted(it.ordinal for it in g.items)


def test_balanced_groups_job_matches_greedy(spark, small_dir):
    from inflight.operators.balance import greedy_one_by_one

    rows = enrichment.balanced_groups_by_latency(spark, small_dir, n=7).collect()
    costs = [round(r.est_ms * 1000) for r in rows]
    ids = [r.request_id for r in rows]
    want = greedy_one_by_one(costs, ids, 7)
    assert {r.request_id: r.group_id for r in rows} == want


def test_data_root_is_set():
    assert os.path.isdir(os.path.join(data_root(), "sf0.001"))
