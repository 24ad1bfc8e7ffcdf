"""Alerts on unanswered requests, with files in any order, redeliveries and restarts."""

from __future__ import annotations

import os
import random
import shutil

import pytest

from sql_results import assert_matches_sql
from inflight.streaming.jobs import STREAM_UNANSWERED_SQL, stream_unanswered_requests
from test_streaming import _split, one_file_per_batch  # the fixture applies here too


def _number(folder: str, order) -> None:
    """Make Spark pick up the files in ``order``: streams read the oldest file first."""
    for age, name in enumerate(order):
        os.utime(os.path.join(folder, name), (1_700_000_000 + age, 1_700_000_000 + age))


@pytest.mark.parametrize("order", ["log", "shuffled"])
def test_alerts_in_any_order_with_a_restart(spark, small_dir, tmp_path, order):
    stage, base, root = (str(tmp_path / name) for name in ("stage", "in", "job"))
    _split(small_dir, stage, "requests", "ingested_at", 4, repeat_every=9)
    _split(small_dir, stage, "call_log", "logged_at", 4, repeat_every=9)
    late = []
    for table in ("requests", "call_log"):
        folder = os.path.join(stage, f"{table}.parquet")
        names = sorted(os.listdir(folder))
        if order == "shuffled":
            random.Random(table).shuffle(names)
        _number(folder, names)
        os.makedirs(os.path.join(base, f"{table}.parquet"))
        for name in names:
            target = os.path.join(base, f"{table}.parquet", name)
            if name in names[:2]:
                shutil.copy2(os.path.join(folder, name), target)
            else:
                late.append((os.path.join(folder, name), target))
    stream_unanswered_requests(spark, base, root=root)
    for source, target in late:
        shutil.copy2(source, target)
    assert_matches_sql(stream_unanswered_requests(spark, base, root=root), STREAM_UNANSWERED_SQL, small_dir)
    assert_matches_sql(stream_unanswered_requests(spark, base, root=root), STREAM_UNANSWERED_SQL, small_dir)
    raised = spark.read.parquet(f"{root}/output/alerts")
    assert raised.count() == raised.select("request_id").distinct().count()
