"""Finding every window of a text that occurs more than once in a corpus.

Listing all windows would multiply the corpus. Instead the windows are grouped by
one key part after the other, and a group is finished as
soon as its windows are known to be all alike or all different:

1. The first part is the window's anchor, its smallest gram by a hash. Consecutive
   windows with the same anchor form one run, so there is one row per run and not
   per window. An anchor that occurs once finishes its run: nothing in it repeats.
2. The second part is everything that the run covers. If an anchor always has the
   same surroundings, its windows repeat as often as it does.
3. Only where surroundings differ, at the ends of shared passages, are windows
   compared one by one; one example of each surrounding is read again for that.

Groups are counted with partial aggregation and the most frequent ones are looked up
by broadcast, so a passage found in a third of all documents needs no task of its own.
Windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inflight.llm.fingerprints import BYTE_VALUES, Spans, anchored_runs, flat_text, word_hashes
from inflight.llm.texts import Scratch, map_texts

# A key is frequent if it holds more than one in so many rows; there are fewer such keys than that.
FREQUENT = 1000

Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word is a symbol; ASCII white space separates words."""
    return word_hashes(*flat_text(texts))


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of UTF-8 is a symbol."""
    data, starts = flat_text(texts)
    return BYTE_VALUES[data], starts


def with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``doc``, a key that also tells documents with equal or null ids apart."""
    return docs.select(
        "doc_id", "text", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("hash")).alias("doc")
    )


def look_up(rows: DataFrame, facts: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Join ``rows`` with what is known of their keys, without sending a frequent key to one task.

    ``facts`` has one row per key and ``times``, the rows that hold it among ``n_rows``.
    Frequent keys, fewer than ``FREQUENT`` of them, are broadcast; the others are shuffled.
    """
    frequent = F.col("times") * FREQUENT > n_rows
    few = facts.where(frequent).drop("times")
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(facts.where(~frequent).drop("times"), key)
    return rows.join(F.broadcast(few), key).unionByName(others)


def repeated_runs(
    docs: DataFrame, symbols: Symbols, window: int, gram: int, scratch: Scratch, linked: bool = False
) -> tuple[DataFrame, int]:
    """The runs of windows whose anchor occurs more than once, and how many runs there are in all.

    Columns: ``doc``, ``first`` and ``last`` (starts of windows), ``label`` (fingerprint of all that the run
    covers) and ``differs`` (whether its anchor has several labels). With ``linked`` also ``next``, the label of
    the run behind it, which is 0 at the end of a text.
    """

    def find_runs(batch: pa.RecordBatch) -> Iterator[dict]:
        runs = anchored_runs(*symbols(batch.column("text")), window, gram)
        follows = np.append(runs.text[1:] == runs.text[:-1], False)[: len(runs.text)]
        yield {
            "doc": batch.column("doc").take(pa.array(runs.text)), "first": runs.first, "last": runs.last,
            "anchor": runs.anchor, "label": runs.label, "next": np.where(follows, np.roll(runs.label, -1), np.uint64(0)),
        }

    columns = "doc struct<id: long, hash: long>, first int, last int, anchor long, label long, next long"
    found = map_texts(docs.select("doc", "text"), find_runs, columns)
    runs = scratch.store(found if linked else found.drop("next"), "runs")
    repeated = scratch.store(
        runs.groupBy("anchor")
        .agg(F.count("*").alias("times"), (F.min("label") != F.max("label")).alias("differs"))
        .where("times > 1"),
        "repeated-anchors",
    )
    n_runs = runs.count()
    runs = scratch.store(look_up(runs, repeated, "anchor", n_runs).drop("anchor"), "repeated-runs")
    scratch.free("runs")
    scratch.free("repeated-anchors")
    return runs, n_runs


def partly_repeated(docs: DataFrame, surroundings: DataFrame, symbols: Symbols, window: int, scratch: Scratch) -> DataFrame:
    """``label``, ``low`` and ``high``: the outermost repeated windows of runs that occur once.

    ``surroundings`` has one example of each label to compare: ``label``, ``times``, ``id`` and ``hash`` of the
    document, ``first`` and ``last``. The examples are read again window by window.
    """
    examples = surroundings.groupBy(F.struct("id", "hash").alias("doc")).agg(
        F.collect_list(F.struct("label", "times", "first", "last")).alias("runs")
    )

    def list_windows(batch: pa.RecordBatch) -> Iterator[dict]:
        values, starts = symbols(batch.column("text"))
        for begin, end, runs in zip(starts, starts[1:], batch.column("runs")):
            label, times, first, last = (runs.values.field(i).to_numpy() for i in range(4))
            length = last - first + 1
            offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            at = np.repeat(first, length) + offset
            yield {
                "window": Spans(values[begin:end]).all_of(window)[at], "label": np.repeat(label, length),
                "at": offset, "alone": np.repeat(times, length) == 1,
            }

    windows = scratch.store(
        map_texts(docs.join(examples, "doc").select("text", "runs"), list_windows, "window long, label long, at int, alone boolean"),
        "windows",
    )
    times = F.sum(F.when(F.col("alone"), 1).otherwise(2)).alias("times")
    twice = scratch.store(windows.groupBy("window").agg(times).where("times > 1"), "repeated-windows")
    # All windows of a run overlap at its anchor, so the outermost repeated ones tell what is covered.
    covered = scratch.store(
        look_up(windows.where("alone").drop("alone"), twice, "window", windows.count())
        .groupBy("label").agg(F.min("at").alias("low"), F.max("at").alias("high")),
        "covered",
    )
    scratch.free("repeated-windows")
    scratch.free("windows")
    return covered


def repeated_spans(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """``doc`` and ``spans``, the stretches of symbols covered by repeated windows.

    ``docs`` comes from :func:`with_key`. Spans are half-open, counted from the
    start of the text, and may overlap; texts without any are left out.
    """
    scratch = Scratch(docs.sparkSession)
    runs, n_runs = repeated_runs(docs, symbols, window, gram, scratch)
    surroundings = scratch.store(
        runs.where("differs")
        .groupBy("label")
        .agg(
            F.count("*").alias("times"), F.first("doc.id").alias("id"), F.first("doc.hash").alias("hash"),
            F.first("first").alias("first"), F.first("last").alias("last"),
        ),
        "surroundings",
    )
    covered = partly_repeated(docs, surroundings, symbols, window, scratch)
    several = surroundings.where("times > 1").select("label", "times")
    whole = runs.where("NOT differs").unionByName(look_up(runs.where("differs"), several, "label", n_runs)).select(
        "doc", "first", (F.col("last") + window).alias("end")
    )
    return spans_of(whole.unionByName(partial_spans(runs, covered, window)))


def partial_spans(runs: DataFrame, covered: DataFrame, window: int) -> DataFrame:
    """``doc``, ``first`` and ``end`` of what :func:`partly_repeated` found in ``runs``."""
    return runs.where("differs").join(covered, "label").select(
        "doc", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high") + window).alias("end")
    )


def spans_of(spans: DataFrame) -> DataFrame:
    """One row per document with all its spans."""
    return spans.groupBy("doc").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def covered_symbols(spans: pa.Scalar, length: int) -> np.ndarray:
    """Marks the symbols of one text that its spans cover (null: none)."""
    change = np.zeros(length + 1, dtype=np.int64)
    if spans.is_valid:
        np.add.at(change, spans.values.field(0).to_numpy(), 1)
        np.add.at(change, spans.values.field(1).to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0
