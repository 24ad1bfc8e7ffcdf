"""A benchmark of thousands of items against BM25 written out over all passages and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from inflight.llm import decontamination
from inflight.llm.decontamination import B, K1, MIN_OVERLAP, MIN_SCORE, RUN, find_leaks


def plain_leaks(docs: list[tuple[int, str]], items: list[tuple[int, str]]) -> set[tuple[int, int]]:
    words = {i: re.findall(r"[a-z0-9]+", text.lower()) for i, text in items}
    df = Counter(w for ws in words.values() for w in set(ws))
    mean, stride = sum(map(len, words.values())) / len(words), max(map(len, words.values()))
    weights = {}
    for i, ws in words.items():
        tf = Counter(ws)
        found = {
            w: math.log1p((len(words) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ws) / mean)) for w, n in tf.items()
        }
        total = sum(found.values())
        weights[i] = {w: x / total for w, x in found.items()}
    leaks = set()
    for doc, text in docs:
        every = re.findall(r"[a-z0-9]+", text.lower())
        for at in range(0, len(every), stride):
            passage = every[at : at + 2 * stride]
            known, runs = set(passage), {tuple(passage[k : k + RUN]) for k in range(len(passage) - RUN + 1)}
            for i, ws in words.items():
                if sum(x for w, x in weights[i].items() if w in known) < MIN_SCORE:
                    continue
                covered = [any(tuple(ws[k : k + RUN]) in runs for k in range(max(0, p - RUN + 1), p + 1) if k + RUN <= len(ws)) for p in range(len(ws))]
                last = re.split(r"[.!?\n]", dict(items)[i].rstrip().rstrip(".!?"))[-1]
                answer = min(len(ws) - len(last.split()), len(ws) - max(1, len(ws) // 4))
                if min(sum(part) / len(part) for part in (covered[:answer], covered[answer:])) >= MIN_OVERLAP:
                    leaks.add((doc, i))
    return leaks


def test_five_thousand_items(spark):
    # Made-up questions with answers; some texts hold a whole item, some only parts of one.
    rng = random.Random(4)
    vocabulary = [f"w{int(3000 * rng.random() ** 2)}" for _ in range(4000)]

    def invented(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(invented(rng.randint(12, 30))) + ". " + " ".join(invented(6)) + ".") for i in range(5000)]
    docs = []
    for n in range(60):
        item = items[n * 80][1].split()
        part = item[: len(item) - n % 12] if n % 3 else item[n % 5 :]
        docs.append((n, " ".join(invented(rng.randint(0, 120)) + part + invented(rng.randint(0, 120)))))
    assert len(items) > decontamination.INDEX_ITEMS
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    rows = [(r.doc_id, r.item_id) for r in found.collect()]
    want = plain_leaks(docs, items)
    assert len(rows) == len(set(rows)) and set(rows) == want and 20 < len(want) < 60
