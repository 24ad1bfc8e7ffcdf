"""Phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from inflight.llm import phrases
from inflight.llm.fingerprints import mix
from inflight.llm.phrases import PhraseIndex, collocations, count_phrases

DOCS = "doc_id long, text string, lang string, phrase string, times long"


def plain_collocations(rows, min_count, longest, top):
    """Every count and cut, written out."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, times in counts.items():
        often = {p: a for p, a in times.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= often[p[i:j]]}
        best = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["the", "The", "old", "mill", "by", "river", "été", "😀", "x", "a", "a"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "! "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rows = [(invented(i, 200), ["en", "fr", None][i % 3]) for i in range(24)]
    return [*rows, rows[0], (None, "en"), ("", None), (" .\n", "fr"), ("a " * 3000, "en"), ("x" * 20_000, "de")]


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_equal_plain_counting(spark, rows, top):
    docs = spark.createDataFrame([(i, *row, "p", 1) for i, row in enumerate(rows)], DOCS).repartition(5)
    assert sorted(map(tuple, collocations(docs, min_count=20, top=top).collect())) == plain_collocations(rows, 20, 5, top)


def test_a_small_bitmap_changes_nothing(spark, rows):
    docs = spark.createDataFrame([(i, *row, "p", 1) for i, row in enumerate(rows)], DOCS).repartition(3)
    assert sorted(map(str, count_phrases(docs, 20, bits=6).collect())) == sorted(map(str, count_phrases(docs, 20).collect()))


def test_a_shard_hands_over_blocks_and_not_single_phrases():
    class Every:
        def has(self, keys):
            return np.ones(len(keys), dtype=bool)

    text = " ".join(f"w{i}" for i in range(5000))
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["en"], "language": [1]})
    parts = list(phrases._count_phrases(batch, Every(), 5))
    assert sum(len(part["lang"]) for part in parts) <= 1 + (1 << phrases.BLOCK_BITS)
    found = Counter(p for part in parts for row in pa.array(part["phrases"]).to_pylist() for p in row)
    words = text.split()
    assert found == Counter([""] + [" ".join(words[i : i + n]) for n in range(1, 6) for i in range(5001 - n)])


def test_a_shard_hands_over_no_rare_phrase_of_frequent_pairs():
    text = " ".join(random.Random(2).choices("abcdefgh", k=2000))
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["en"], "language": [1]})
    words = phrases.read_words(batch).key

    class WordsAndPairs:
        def has(self, keys):
            return np.isin(keys, np.append(words, mix(words[:-1] * np.uint64(3) + words[1:])))

    parts = phrases._count_phrases(batch, WordsAndPairs(), 5)
    found = [p for part in parts for row in pa.array(part["phrases"]).to_pylist() for p in row]
    assert len(found) == 1 + 8 + 64 and max(map(len, found)) == 3


@pytest.mark.parametrize("n", [1, 50_000])
def test_packed_numbers_come_back(n):
    rng = np.random.default_rng(3)
    slots, times = np.sort(rng.integers(0, 1 << 22, n)), rng.integers(1, 1 << 20, n)
    got = phrases.unpack(pa.py_buffer(phrases.pack(slots, times)), n)
    assert np.array_equal(got, [slots, times])


def test_first_count_finds_all_frequent_phrases_in_little_space(spark):
    texts = [" ".join(random.Random(i).choices([f"w{j}" for j in range(40)], k=4000)) for i in range(6)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "language": [1] * 6})
    words = phrases.read_words(batch)
    parts = list(phrases._count_slots(batch, 10, 5))
    assert sum(map(len, parts[0]["packed"])) < 8 * sum(parts[0]["size"])
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, language long").repartition(4)
    found = {row.key % (1 << 64) for row in phrases.frequent_keys(docs, 10, 5).collect()}
    starts = [np.arange(t * 4000, (t + 1) * 4000) for t in range(6)]
    want = set()
    for length in range(1, 6):
        at = np.concatenate([s[: 4001 - length] for s in starts])
        keys, times = np.unique(phrases.phrase_keys(words.key, at, length) >> np.uint64(32), return_counts=True)
        want |= {int(k) << 32 for k in keys[times >= 10]}
    assert found >= want and len(found) <= len(want) + 5


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_index_lists_every_phrase_once():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 4, 500), 0)
    for length, places, times in PhraseIndex(words, 4).phrases():
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        want = Counter(w for w in windows if 0 not in w)
        assert {tuple(words[p : p + length]): t for p, t in zip(places, times)} == want and len(places) == len(want)


def test_separators():
    assert {chr(b) for b in np.flatnonzero(phrases.BETWEEN)} == set(".,;:!?\n\x0b\x0c\r \t")
