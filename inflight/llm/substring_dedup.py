"""Removing passages of words that occur more than once, by compacting a de Bruijn graph.

Every run of ``window`` consecutive words is an edge of the graph; it leads from its first
``window - 1`` words to its last ones. A passage that repeats is a path of edges that occur more than once.

1. Edges are cut into short pieces of paths, as one row each: neighbouring edges that share an anchor (see
   :mod:`inflight.llm.repeats`). Pieces whose anchor occurs once are dropped.
2. Where one piece is always followed by the same other piece, and that one never occurs without it, the
   path doesn't branch. Such pieces are joined into whole passages by pointer doubling: with every join, each
   piece knows the way twice as far ahead.
3. A passage is now one row per occurrence, with its coordinates in the source text. Its words are read there
   and compared by a 128-bit digest, so words aren't removed because two 64-bit fingerprints happen to agree.
4. Pieces that occur once may still hold repeated edges, at the ends of passages. Only there edges are listed
   one by one. They are compared by fingerprint.

Words are separated by ASCII white space and compared as they are. Null texts count
as empty. Texts shorter than a window keep all their words. Rows that share a
``doc_id`` count as further occurrences of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.fingerprints import flat_text, word_bounds
from inflight.llm.repeats import (
    covered_symbols, look_up, partial_spans, partly_repeated, repeated_runs, spans_of, with_key, words,
)
from inflight.llm.texts import DOCUMENTS, Scratch, map_texts, read_texts
from inflight.plans.common import small

WINDOW = 35
GRAM = 12  # words of an anchor


def compact_paths(pieces: DataFrame, scratch: Scratch) -> DataFrame:
    """Join pieces that only occur one behind the other into whole paths.

    ``pieces`` has one row per ``label`` with ``times`` (its occurrences), ``edges`` (its length) and ``next``, the
    label behind all of its occurrences, or null if that varies. Returns ``label`` (the first piece of each
    path), ``times`` and ``edges`` (the length of the path). A text ends, so no such path is a circle.
    """
    follower = pieces.select(F.col("label").alias("next"), "times")
    links = scratch.store(pieces.join(follower, ["next", "times"]).select("label", "next"), "links")
    inner = links.select(F.col("next").alias("label"), F.lit(True).alias("inner"))
    paths = scratch.store(
        pieces.drop("next").join(links, "label", "left").join(inner, "label", "left").withColumn("inner", F.coalesce("inner", F.lit(False))),
        "paths-0",
    )
    scratch.free("links")
    step = 0
    while not paths.where("next IS NOT NULL").isEmpty():
        ahead = paths.select(F.col("label").alias("next"), F.col("edges").alias("more"), F.col("next").alias("then"))
        longer = paths.join(ahead, "next", "left").select(
            "label", "times", (F.col("edges") + F.coalesce("more", F.lit(0))).alias("edges"), F.col("then").alias("next"), "inner"
        )
        paths = scratch.store(longer, f"paths-{step + 1}")
        scratch.free(f"paths-{step}")
        step += 1
    return paths.where("NOT inner").select("label", "times", "edges")


def confirmed(docs: DataFrame, passages: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``passages`` (``doc``, ``first``, ``end``) whose words occur in another place as well, by the source texts."""

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        first, end, texts = word_bounds(*flat_text(batch.column("text")))
        data = flat_text(batch.column("text"))[0].tobytes()
        of_text, starts, ends, digests = [], [], [], []
        for i, (begin, spans) in enumerate(zip(texts, batch.column("spans"))):
            for a, b in zip(*(spans.values.field(k).to_pylist() for k in (0, 1))):
                passage = b" ".join(data[first[begin + a] : end[begin + b - 1]].split())
                of_text.append(i)
                starts.append(a)
                ends.append(b)
                digests.append(hashlib.blake2b(passage, digest_size=16).digest())
        yield {"doc": batch.column("doc").take(pa.array(of_text, pa.int64())), "first": starts, "end": ends, "digest": digests}

    found = scratch.store(
        map_texts(
            docs.join(spans_of(passages), "doc").select("doc", "text", "spans"), read,
            "doc struct<id: long, hash: long>, first int, end int, digest binary",
        ),
        "passages",
    )
    alone = found.groupBy("digest").agg(F.count("*").alias("times")).where("times = 1").select("digest")
    return found.join(small(alone), "digest", "left_anti").drop("digest")


def repeated_passages(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc`` and ``spans``, the stretches of words covered by repeated windows; ``docs`` comes from ``with_key``."""
    scratch = Scratch(docs.sparkSession)
    runs, n_runs = repeated_runs(docs, words, window, gram, scratch, linked=True)
    pieces = scratch.store(
        runs.groupBy("label").agg(
            F.count("*").alias("times"), F.max("differs").alias("differs"), F.min("next").alias("next"), F.max("next").alias("other"),
            F.first("doc.id").alias("id"), F.first("doc.hash").alias("hash"), F.first("first").alias("first"), F.first("last").alias("last"),
        ),
        "pieces",
    )
    covered = partly_repeated(docs, pieces.where("differs"), words, window, scratch)
    always = F.when((F.col("next") == F.col("other")) & (F.col("next") != 0), F.col("next"))
    paths = compact_paths(
        pieces.where("times > 1").select("label", "times", (F.col("last") - F.col("first") + 1).alias("edges"), always.alias("next")), scratch
    )
    passages = look_up(runs.select("doc", "first", "label"), paths, "label", n_runs).select(
        "doc", "first", (F.col("first") + F.col("edges") - 1 + window).cast("int").alias("end")
    )
    return spans_of(confirmed(docs, passages, scratch).unionByName(partial_spans(runs, covered, window)))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Each document's text without the words that any repeated window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by single spaces).
    """
    docs = with_key(docs)
    spans = repeated_passages(docs, window, gram)

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        first, end, texts = word_bounds(*flat_text(batch.column("text")))
        data = flat_text(batch.column("text"))[0].tobytes()
        n_words, n_removed, kept = [], [], []
        for a, b, spans in zip(texts, texts[1:], batch.column("spans")):
            gone = covered_symbols(spans, b - a)
            n_words.append(b - a)
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([data[i:j] for i, j in zip(first[a:b][~gone].tolist(), end[a:b][~gone].tolist())]).decode())
        yield {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_removed": n_removed, "kept": kept}

    joined = docs.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return map_texts(joined, remove, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document, and the SHA-256 of what is left."""
    cleaned = remove_repeated_passages(read_texts(spark, base_dir, "documents", DOCUMENTS))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
