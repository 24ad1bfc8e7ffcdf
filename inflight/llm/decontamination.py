"""Finding benchmark items that leaked into training text.

The benchmark is the indexed side and every passage of every document a query. An
item is retrieved when the passage scores at least ``MIN_SCORE`` of what the
item's own text would (BM25), and reported when its question and its answer are
both found in the passage, by runs of three words.

The index keeps, for blocks of items of similar length, each word's largest
contribution. Summed over a passage they bound what any item of a block can score,
so nearly all blocks are ruled out together (block-max WAND), and only the rest are
scored item by item. Words that the text is full of say little and cost most: each
item counts its commonest words as given, up to ``GIVEN`` of its threshold, and the
bounds are made of the others. Nothing above the threshold is lost either way.

A small benchmark is an index that every task holds. A larger one stays a table of
postings: passages are joined with the block maxima of their words, which leaves few
blocks to score, and the benchmark never passes through the driver.

Words are runs of letters and digits, A-Z read as a-z; passages are twice as long
as the longest item and overlap by half, so every item fits whole into one.

Null and empty texts have no leaks, and items without words are never reported. Items
of fewer than ``MIN_WORDS`` words are reported only where all their words follow each
other as given; very short ones may do so by chance. Items or documents given twice
are reported twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflight.llm.fingerprints import flat_text, mix, word_hashes
from inflight.llm.phrases import Bitmap
from inflight.llm.texts import BENCHMARK, DOCUMENTS, map_texts, per_text, read_texts
from inflight.operators.ordering import with_ordinal
from inflight.session import ensure_workspace

MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
MIN_WORDS = 5
RUN = 3
GIVEN = 0.6
BLOCK = 16
INDEX_ITEMS = 1024  # items of an index that every task holds; it takes a few dozen MB
K1, B = 1.2, 0.75

HITS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"

# ASCII characters other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*flat_text(texts), lower=True, between=BETWEEN)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    runs = words
    for place in range(1, size):
        runs = mix(runs[:-1] * np.uint64(3) + words[place:])
    return runs


class Item:
    """One benchmark item: its words' runs and where its answer starts."""

    def __init__(self, item_id: int, text: str, words: np.ndarray):
        self.item_id = item_id
        self.words = words
        self.run = RUN if len(words) >= MIN_WORDS else len(words)
        self.runs = _runs(words, self.run)
        # The answer is the last sentence, and at least the last quarter of the words.
        body = text.rstrip().rstrip(".!?")
        last = body[max(body.rfind(end) for end in ".!?\n") + 1 :]
        n_last = len(_words(pa.array([last]))[0])
        self.answer = min(len(words) - n_last, len(words) - max(1, len(words) // 4))

    def overlaps(self, runs: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and the answer's words within runs that the passage has too."""
        shared = np.isin(self.runs, runs)
        covered = np.convolve(shared, np.ones(self.run)) > 0
        answer = float(covered[self.answer :].mean())
        return (float(covered[: self.answer].mean()) if self.answer else answer), answer


class BenchmarkIndex:
    """Inverted index with block maxima, scaled so that 1 is each item's threshold."""

    def __init__(self, rows: Iterable[tuple[int, str]]):
        rows = [(i, text) for i, text in rows if text]
        words, starts = _words(pa.array([text for _, text in rows], pa.string()))
        items = [Item(i, text, words[a:b]) for (i, text), a, b in zip(rows, starts, starts[1:]) if b > a]
        self.items = sorted(items, key=lambda item: len(item.words))
        counted = [np.unique(item.words, return_counts=True) for item in self.items]
        self.terms, df = np.unique(np.concatenate([np.empty(0, np.uint64), *(t for t, _ in counted)]), return_counts=True)
        sizes = [len(item.words) for item in items]
        self.stride = max(sizes, default=1)
        rarity = np.log1p((len(items) - df + 0.5) / (df + 0.5))
        mean = sum(sizes) / max(1, len(items))
        self.postings = []
        for item, (terms, tf) in zip(self.items, counted):
            place = np.searchsorted(self.terms, terms)
            weight = rarity[place] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(item.words) / mean))
            weight /= MIN_SCORE * weight.sum()
            self.postings.append((place, weight))
        self.maxima = None

    def _bound(self, frequency: np.ndarray) -> None:
        """Set the block maxima, given how often the searched text has each term."""
        self.maxima = np.zeros((len(self.terms), math.ceil(len(self.items) / BLOCK)), np.float32)
        for n, (place, weight) in enumerate(self.postings):
            order = np.argsort(-frequency[place], kind="stable")
            asked = order[np.cumsum(weight[order]) > GIVEN]
            needed = 1 - (weight.sum() - weight[asked].sum())
            column = self.maxima[:, n // BLOCK]
            column[place[asked]] = np.maximum(column[place[asked]], weight[asked] / needed)
        self.telling = self.maxima.any(axis=1)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """The items found in each text, each with its best passage's figures."""
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        words, starts = _words(texts)
        if not len(words) or not self.items:
            return [[] for _ in found]
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        n_passages = -(-np.diff(starts) // self.stride)
        first_passage = np.concatenate([[0], np.cumsum(n_passages)])
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[place] == words
        if self.maxima is None:
            self._bound(np.bincount(place[known], minlength=len(self.terms)))
        known = np.flatnonzero(known & self.telling[place])
        at = (known - starts[owner[known]]) // self.stride
        passage = first_passage[owner[known]] + at
        # A passage covers two strides, so a word lies in that of its own stride and in the one before.
        keys = np.concatenate([passage, (passage - 1)[at > 0]]) * len(self.terms)
        keys = np.unique(keys + np.concatenate([place[known], place[known][at > 0]]))
        passages, terms = keys // len(self.terms), keys % len(self.terms)
        begins = np.flatnonzero(np.concatenate([[True], passages[1:] != passages[:-1]])) if len(keys) else keys
        step = 4096
        for low in range(0, len(begins), step):
            part = begins[low : low + step + 1]
            end = part[-1] if len(part) > step else len(keys)
            part = part[:step]
            bounds = np.add.reduceat(self.maxima[terms[part[0] : end]], part - part[0], axis=0)
            for i, block in zip(*np.nonzero(bounds >= 0.9999)):
                number = passages[part[i]]
                doc = int(np.searchsorted(first_passage, number, side="right")) - 1
                begin = starts[doc] + (number - first_passage[doc]) * self.stride
                passage_words = words[begin : min(begin + 2 * self.stride, starts[doc + 1])]
                self._score(int(block), passage_words, found[doc])
        return [[hit for _, hit in sorted(hits.items())] for hits in found]

    def _score(self, block: int, words: np.ndarray, hits: dict[int, dict]) -> None:
        terms = np.unique(words)
        for n in range(block * BLOCK, min(len(self.items), (block + 1) * BLOCK)):
            place, weight = self.postings[n]
            score = float(weight[np.isin(self.terms[place], terms, assume_unique=True)].sum())
            if score < 0.9999:
                continue
            question, answer = self.items[n].overlaps(_runs(words, self.items[n].run))
            better = n not in hits or score * MIN_SCORE > hits[n]["score"]
            if question >= MIN_OVERLAP and answer >= MIN_OVERLAP and better:
                hits[n] = {
                    "item_id": self.items[n].item_id, "score": score * MIN_SCORE,
                    "question_overlap": question, "answer_overlap": answer,
                }


def leaks_in(items: list[tuple[int, str]], text: str | Column = "text") -> Column:
    """The benchmark items found in each text."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    def start():
        index = BenchmarkIndex(items)
        return lambda texts: pa.array(index.search(texts), kind)

    return per_text(start, HITS, text)


def _key() -> Column:
    """Tells documents apart by id and text, also where ids repeat or are null."""
    return F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("hash"))


def _postings(benchmark: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The index as tables: items by block, each block's largest weight of every asked word, and the longest item.

    Weights are those of :class:`BenchmarkIndex`. An item's commonest words, by the items that hold
    them, count as given.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        words, starts = _words(batch.column("text"))
        sizes = np.diff(starts)
        some = np.flatnonzero(sizes)
        terms, counts = zip(*(np.unique(words[starts[i] : starts[i + 1]], return_counts=True) for i in some)) if len(some) else ([], [])
        yield {
            "item_id": batch.column("item_id").take(pa.array(some)), "text": batch.column("text").take(pa.array(some)),
            "n_words": sizes[some], "terms": [t.view(np.int64) for t in terms], "counts": list(counts),
        }

    items = map_texts(benchmark.select("item_id", "text"), count, "item_id long, text string, n_words long, terms array<long>, counts array<long>")
    items = with_ordinal(items, ["n_words", "item_id", "text"], "item").withColumn("block", F.floor(F.col("item") / BLOCK)).checkpoint()
    n_items, mean, longest = items.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    held = items.select("item", "block", "n_words", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("tf"))))
    common = held.groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.log1p((n_items - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n_words") / F.lit(mean or 1.0)))
    item = Window.partitionBy("item")
    weighed = held.join(common, "term").withColumn("weight", weight).withColumn(
        "weight", F.col("weight") / (MIN_SCORE * F.sum("weight").over(item))
    ).withColumn("asked", F.sum("weight").over(item.orderBy(F.desc("df"), "term").rowsBetween(Window.unboundedPreceding, 0)) > GIVEN)
    needed = 1 - F.sum(F.when(F.col("asked"), 0.0).otherwise(F.col("weight"))).over(item)
    weighed = weighed.withColumn("share", F.when(F.col("asked"), F.col("weight") / needed)).checkpoint()
    maxima = weighed.where("asked").groupBy("term", "block").agg(F.max("share").alias("most")).checkpoint()
    weights = weighed.groupBy("item").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    blocks = items.select("item", "block", "item_id", F.col("text").alias("item_text")).join(weights, "item")
    return blocks.checkpoint(), maxima, longest or 1


def _joined_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc`` and ``hits`` of all documents with leaks, for a benchmark of any size.

    The documents' passages are joined with the block maxima, word by word, and only blocks whose
    sum reaches the threshold are scored item by item. Each text is read once for its words, and
    again if anything is to be scored.
    """
    ensure_workspace(docs.sparkSession)
    blocks, maxima, stride = _postings(benchmark)
    asked = Bitmap(maxima.select(F.col("term").alias("key")))
    texts = docs.select(_key().alias("doc"), "text").where("text IS NOT NULL")

    def list_terms(batch: pa.RecordBatch) -> Iterator[dict]:
        words, starts = _words(batch.column("text"))
        known = np.flatnonzero(asked.has(words))
        owner = np.searchsorted(starts, known, side="right") - 1
        passage = (known - starts[owner]) // stride
        inner = passage > 0  # a passage covers two strides
        rows = np.stack([np.append(owner, owner[inner]), np.append(passage, passage[inner] - 1), np.append(words[known], words[known[inner]]).view(np.int64)])
        owner, passage, term = np.unique(rows, axis=1)
        yield {"doc": batch.column("doc").take(pa.array(owner)), "passage": passage, "term": term}

    key = "doc struct<id: long, hash: long>"
    passages = map_texts(texts, list_terms, f"{key}, passage long, term long")
    near = passages.join(maxima, "term").groupBy("doc", "passage", "block").agg(F.sum("most").alias("bound")).where("bound >= 0.9999")
    asked_for = near.join(blocks, "block").groupBy("doc", "item").agg(
        F.collect_set("passage").alias("passages"), *(F.first(c).alias(c) for c in ("item_id", "item_text", "terms", "weights"))
    )

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        words, starts = _words(batch.column("text"))
        for n, row in enumerate(batch.drop_columns(["text"]).to_pylist()):
            item = Item(row["item_id"], row["item_text"], _words(pa.array([row["item_text"]]))[0])
            terms, weights = np.array(row["terms"], np.int64).view(np.uint64), np.array(row["weights"])
            best = None
            for passage in sorted(row["passages"]):
                begin = starts[n] + passage * stride
                found = words[begin : min(begin + 2 * stride, starts[n + 1])]
                total = float(weights[np.isin(terms, found)].sum())
                if total >= 0.9999 and (best is None or total * MIN_SCORE > best["score"]):
                    question, answer = item.overlaps(_runs(found, item.run))
                    if question >= MIN_OVERLAP and answer >= MIN_OVERLAP:
                        best = {"item_id": row["item_id"], "score": total * MIN_SCORE, "question_overlap": question, "answer_overlap": answer}
            if best:
                yield {"doc": [row["doc"]], "hit": [best]}

    scored = map_texts(texts.dropDuplicates(["doc"]).join(asked_for, "doc"), score, f"{key}, hit {HITS[6:-1]}")
    return scored.groupBy("doc").agg(F.sort_array(F.collect_list("hit")).alias("hits"))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row``, each of ``docs`` as a struct, and ``hits``, the items found in its text.

    A benchmark of up to ``INDEX_ITEMS`` items is sent to the tasks as one index; a larger one stays a table.
    """
    rows = benchmark.select("item_id", "text").orderBy("item_id", "text").limit(INDEX_ITEMS + 1).collect()
    if len(rows) <= INDEX_ITEMS:
        return docs.select(F.struct("*").alias("row"), leaks_in([(r["item_id"], r["text"]) for r in rows]).alias("hits"))
    found = _joined_leaks(docs, benchmark)
    return docs.select(F.struct("*").alias("row"), _key().alias("doc")).join(found, "doc", "left").select(
        "row", F.coalesce("hits", F.array().cast(HITS)).alias("hits")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per leaked item of ``benchmark`` (``item_id``, ``text``) in each of ``docs`` (``doc_id``, ``text``)."""
    found = with_leaks(docs.select("doc_id", "text"), benchmark).select("row.doc_id", F.explode("hits").alias("hit"))
    return found.select("doc_id", "hit.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return with_leaks(docs, benchmark).where(F.size("hits") == 0).select("row.*")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_leaks(
        read_texts(spark, base_dir, "documents", DOCUMENTS), read_texts(spark, base_dir, "benchmark", BENCHMARK)
    )
