"""Calls that hang or are refused, against made-up services."""

from __future__ import annotations

import statistics
import threading
import time
import tracemalloc

import numpy as np
import pytest
from inflight.functions.service import  PartlyDown, md5_lookup
from inflight.operators import outages
from inflight.operators.reuse import BLOCK, smaller_before


def test_quick_calls_are_handed_over_together(monkeypatch):
    handed, submit = [], outages.ThreadPoolExecutor.submit

    def counted(pool, fn, *args):
        handed.append(args)
        return submit(pool, fn, *args)

    monkeypatch.setattr(outages.ThreadPoolExecutor, "submit", counted)
    calls = (outages.Call(n % 3, n, (n % 3, str(n))) for n in range(20_000))
    outcomes = {o.key: o.result for o in outages.OutageCalls(PartlyDown({}), 10).run(calls)}
    assert outcomes == {n: md5_lookup(str(n)) for n in range(20_000)}
    assert len(handed) < 5_000


def test_comparing_a_block_of_uses_takes_little_memory():
    places = np.arange(BLOCK)[::-1].copy()
    tracemalloc.start()
    try:
        assert not smaller_before(places).any()
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
