"""Reuse distances, change points and URL templates against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from inflight.operators.reuse import reuse_distances, smaller_before


def test_smaller_before():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 200):
        values = rng.integers(0, 20, n)
        assert smaller_before(values).tolist() == [int((values[:i] < values[i]).sum()) for i in range(n)]


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_reuse_distances(spark, block):
    rng = random.Random(block)
    keys = [rng.choice(["hot", "hot", *"abcdefghij"]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(keys)) + [(5, keys[5])], "n long, key string").repartition(4)
    want = []
    for i, key in enumerate(keys):
        last = max((j for j in range(i) if keys[j] == key), default=None)
        want.append((i, None if last is None else len(set(keys[last + 1 : i]))))
    assert sorted(map(tuple, reuse_distances(df, "key", ["n"], block).collect())) == want


def plain_templates(keys: list[str], most: int) -> dict[str, str]:
    made, rest = {}, {}
    for key in keys:
        address = key.split("#")[0].split("?")[0]
        scheme, _, other = address.partition("://")
        made[key], rest[key] = f"{scheme}://{other.split('/')[0]}", other.split("/")[1:]
    while any(rest.values()):
        values = defaultdict(set)
        for key, parts in rest.items():
            if parts:
                values[made[key]].add(parts[0])
        wide = {template for template, found in values.items() if len(found) > most}
        for key, parts in rest.items():
            if parts:
                made[key] += "/" + ("*" if made[key] in wide else parts[0])
                rest[key] = parts[1:]
    for key in keys:
        _, asks, query = key.split("#")[0].partition("?")
        made[key] += asks + "&".join(p.partition("=")[0] + ("=*" if "=" in p else "") for p in query.split("&"))
    return made
