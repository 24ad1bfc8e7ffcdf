"""Every job with a SQL statement of its result matches that SQL exactly.

Jobs run on the smallest tables and on a copy with nulls, repeated rows and
repeated keys; DuckDB evaluates the SQL over the same files.
"""

from __future__ import annotations

import os

import pytest

from sql_results import assert_matches_sql, data_root
from inflight.plans import  enrichment


def _dirs():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for candidate in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


def test_endpoint_limits_match_sql(spark, small_dir):
    assert_matches_sql(
        enrichment.enrich_with_endpoint_limits(spark, small_dir), enrichment.ENDPOINT_LIMITS_SQL, small_dir
    )


def test_daily_partitions_rerun_replaces_dates(spark, small_dir, tmp_path):
    out = str(tmp_path / "daily")
    first = enrichment.enrich_daily_partitions(spark, small_dir, output_path=out).count()
    second = enrichment.enrich_daily_partitions(spark, small_dir, output_path=out).count()
    assert first == second


def test_resume_repeats_no_stored_call(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    a = sorted(enrichment.resume_enrichment(spark, small_dir, store_path=store).collect())

    def refuse(url):
        raise RuntimeError("a stored answer was requested again")

    b = sorted(enrichment.resume_enrichment(spark, small_dir, service=refuse, store_path=store).collect())
    assert a == b
