"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from inflight.functions.service import md5_lookup
from inflight.operators.calls import call_concurrent
from inflight.plans import enrichment
from inflight.plans.common import spread_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_spreads_and_deduplicates_in_one_exchange(spark, small_dir):
    df = call_concurrent(spread_requests(spark, small_dir, 8, "url"), md5_lookup, "url", "r", "string")
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(request_id" in plan and "ArrowEvalPython" in plan
    assert "ReadSchema: struct<request_id:bigint,url:string>" in plan


def test_endpoint_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(enrichment.filter_then_enrich(spark, small_dir))
    assert "PushedFilters: [IsNotNull(endpoint_id), EqualTo(endpoint_id,1)]" in plan


def test_top_k_keeps_k_rows_per_partition_before_shuffling(spark, small_dir):
    from inflight.plans import calllog

    plan = _plan(calllog.slowest_calls_top_k(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
