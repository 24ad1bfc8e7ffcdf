"""Phrases of words that occur together more often than chance explains.

A phrase's score compares how often it occurs with what its two parts would give by
chance, at the cut that explains it best. Phrases never cross punctuation or lines.

1. Every batch of texts is a shard with an index of its own: the words sorted by the
   ``longest`` words from there on, and the word before each (a Burrows-Wheeler
   transform over word ids). A phrase is an interval of that order. Its extensions by a
   word to the right lie inside the interval; those to the left are found for all
   intervals at once by stepping to the words before (see :class:`PhraseIndex`).
2. All phrases are counted first, by the upper half of their fingerprints, and summed
   over all shards. A shard hands these over sorted and packed, at about two bytes a
   phrase, so what is exchanged grows with the text and not with the phrases that more
   text makes frequent. What is frequent reaches the tasks as a bitmap of bounded size.
   Where two fingerprints can't be told apart, more is counted than needed, never less.
3. Then the frequent words and phrases are counted as text, and summed over all shards.
   All figures of the result come from these exact counts. A shard hands them over in
   blocks by fingerprint, one row each.

Languages are counted apart; a null language counts as ``und``. A-Z are read as a-z.
Null and empty texts have no words. A row that is given twice counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflight.llm.fingerprints import LOWER_VALUES, flat_text, mix, span_hashes, word_bounds
from inflight.llm.texts import DOCUMENTS, Scratch, map_texts, read_texts

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
COVERED_PERCENT = 100  # a phrase goes if a longer one that holds it has this share of its count
SHARD_BYTES = 3 << 20  # text of one shard; its index takes some twenty times as much memory
BLOCK_BITS = 10  # phrases are summed up in 1024 blocks, as text in as many for each language
SLOT_BITS = 32  # of the fingerprints by which phrases are counted first
BITMAP_BITS = 27  # 16 MB at most, however many phrases are frequent

# Characters that end a piece, and all that separate words.
ENDS = np.zeros(256, dtype=bool)
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = ENDS.copy()
BETWEEN[[0x20, 0x09]] = True


class PhraseIndex:
    """All phrases of up to ``depth`` words in a sequence of word ids, where 0 ends a piece.

    The sequence must end with 0. Places are sorted by the ``depth`` words that start
    there, so a phrase's places form an interval. The words before an interval's places,
    sorted, give the intervals of all phrases that are longer by one word to the left.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.depth = depth
        rank, known = words.astype(np.int64), 1
        while known < depth:
            step = min(known, depth - known)
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:]
            rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
            known += step
        self.places = np.argsort(rank, kind="stable")
        before = words[self.places - 1]
        self.source = np.argsort(before, kind="stable")
        self.first = before[self.source]  # the first word at each place of the order

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length: one place of each distinct phrase, and how often it occurs."""
        new_word = np.ones(len(self.first), dtype=bool)
        new_word[1:] = self.first[1:] != self.first[:-1]
        begins, whole = new_word, self.first > 0
        for length in range(1, self.depth + 1):
            if length > 1:
                interval = np.cumsum(begins)[self.source]
                begins = new_word.copy()
                begins[1:] |= interval[1:] != interval[:-1]
                whole = whole[self.source] & (self.first > 0)
            at = np.flatnonzero(begins)
            times = np.diff(np.append(at, len(begins)))
            yield length, self.places[at[whole[at]]], times[whole[at]]


class Words(NamedTuple):
    """The words of a batch of texts."""

    raw: np.ndarray  # the texts' bytes, A-Z as a-z
    first: np.ndarray
    end: np.ndarray
    key: np.ndarray  # fingerprint of the word and its language
    text: np.ndarray  # index of its text
    follows: np.ndarray  # whether the word before is in the same piece

    def phrases(self, at: np.ndarray, length: np.ndarray) -> pa.Array:
        """The ``length`` words from each word ``at``, joined by spaces."""
        words = _runs(at, length)
        last = np.cumsum(length) - 1
        inner = np.ones(len(words), dtype=bool)
        inner[last] = False
        sizes = self.end[words] - self.first[words] + inner
        data = self.raw[_runs(self.first[words], sizes)]
        ends = np.cumsum(sizes)
        data[ends[inner] - 1] = ord(" ")
        offsets = np.append(0, ends[last]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs of ``sizes`` that begin at ``first``, run after run."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def read_words(batch: pa.RecordBatch) -> Words:
    """The words of the batch's ``text``, told apart by ``language``, a number."""
    data, starts = flat_text(batch.column("text"))
    first, end, texts = word_bounds(data, starts, BETWEEN)
    owner = np.repeat(np.arange(len(texts) - 1), np.diff(texts))
    language = mix(batch.column("language").to_numpy().view(np.uint64))
    key = mix(span_hashes(data, first, end, LOWER_VALUES) ^ language[owner])
    follows = np.zeros(len(first), dtype=bool)
    if len(first):
        ended = np.cumsum(ENDS[data], dtype=np.int32)
        follows[1:] = (ended[first[1:]] == ended[first[:-1]]) & (owner[1:] == owner[:-1])
    upper = (data >= ord("A")) & (data <= ord("Z"))
    return Words(data + 32 * upper.astype(np.uint8), first, end, key, owner, follows)


def phrase_keys(key: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the ``length`` words from each word ``at``, from those of all words."""
    found = key[at]
    for more in range(1, length):
        found = mix(found * np.uint64(3) + key[at + more])
    return found


def pack(slots: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers and how often each occurs, in little space."""
    columns = np.stack([np.diff(slots, prepend=slots[:1] * 0), times]).astype("<u4")
    planes = columns.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1)  # like bytes side by side
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: pa.Buffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` numbers and their times that :func:`pack` was given."""
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd"), np.uint8).reshape(2, 4, size)
    steps, times = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]
    return np.cumsum(steps, dtype=np.int64), times.astype(np.int32)


def sequence(ids: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ids with a 0 before each piece and at the end, and the place of every word among them."""
    place = np.arange(len(ids)) + np.cumsum(~follows)
    words = np.zeros(len(ids) + int((~follows).sum()) + 1, np.int64)
    words[place] = ids
    return words, place


class Bitmap:
    """Which fingerprints are frequent; may say so of a few others too."""

    def __init__(self, frequent: DataFrame, bits: int = BITMAP_BITS):
        """``frequent`` holds the fingerprints as ``key``."""
        slots = frequent.select(F.shiftrightunsigned("key", 64 - bits).alias("slot"))
        parts = slots.groupBy(F.shiftright("slot", 6).alias("part")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
        ).toPandas()
        self._shift = np.uint64(64 - bits)
        self._parts = np.zeros(1 << (bits - 6), np.uint64)
        self._parts[parts["part"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64).view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> self._shift
        return (self._parts[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _count_slots(batch: pa.RecordBatch, min_count: int, longest: int) -> Iterator[dict]:
    """Upper bits of the fingerprints of all phrases of one shard, and how often they occur, in blocks.

    Times stop at ``min_count``, which is all that matters for whether they reach it together.
    """
    words = read_words(batch)
    if not len(words.key):
        return
    key, follows = words.key, words.follows
    del words
    ids = np.unique(key, return_inverse=True)[1]
    sequence_ids, place = sequence(ids + 1, follows)
    word_at = np.zeros(len(sequence_ids), np.int64)
    word_at[place] = np.arange(len(ids))
    del ids, place
    low = np.uint64(64 - SLOT_BITS)
    counted = np.concatenate([
        (phrase_keys(key, word_at[at], length) >> low << low) | np.minimum(times, min_count).astype(np.uint64)
        for length, at, times in PhraseIndex(sequence_ids, longest).phrases()
    ])
    counted.sort()
    slots, times = (counted >> low).astype(np.int64), counted & np.uint64((1 << 64 - SLOT_BITS) - 1)
    width = 1 << (SLOT_BITS - BLOCK_BITS)
    bounds = np.searchsorted(slots, np.arange((1 << BLOCK_BITS) + 1) * width)
    blocks = np.flatnonzero(np.diff(bounds))
    yield {
        "block": blocks, "size": np.diff(bounds)[blocks],
        "packed": [pack(slots[bounds[b] : bounds[b + 1]] - b * width, times[bounds[b] : bounds[b + 1]]) for b in blocks],
    }


def frequent_keys(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Fingerprints (``key``) that stand for all phrases that can occur ``min_count`` times; the lower bits are 0."""

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << (SLOT_BITS - BLOCK_BITS), np.int32)
        for batch in batches:
            for packed, size in zip(batch["packed"], batch["size"].to_pylist()):
                np.add.at(counts, *unpack(packed.as_buffer(), size))
        slots = np.flatnonzero(counts >= min_count) + key[0].as_py() * len(counts)
        yield pa.RecordBatch.from_pydict({"key": slots << (64 - SLOT_BITS)})

    blocks = map_texts(
        texts, lambda batch: _count_slots(batch, min_count, longest), "block int, size int, packed binary", SHARD_BYTES
    )
    return blocks.groupBy("block").applyInArrow(add_up, "key long")


def _count_phrases(batch: pa.RecordBatch, frequent: Bitmap, longest: int) -> Iterator[dict]:
    """All words and phrases of one shard that can be frequent, in blocks; the empty phrase counts all words."""
    words = read_words(batch)
    if not len(words.key):
        return
    langs, lang = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
    totals = np.bincount(lang[words.text], minlength=len(langs))
    yield {"lang": langs.tolist(), "block": [0] * len(langs), "phrases": [[""]] * len(langs), "times": totals[:, None].tolist()}
    known = frequent.has(words.key)
    _, at, times = np.unique(words.key[known], return_index=True, return_counts=True)
    at = np.flatnonzero(known)[at]
    found = [(at, np.ones(len(at), np.int64), times, words.key[at])]
    joined = np.zeros(len(known), dtype=bool)  # with the word before
    joined[1:] = words.follows[1:] & known[1:] & known[:-1]
    joined[1:] &= frequent.has(phrase_keys(words.key, np.arange(len(known) - 1), 2))
    inside = joined.copy()
    inside[:-1] |= joined[1:]
    inside = np.flatnonzero(inside)
    _, ids = np.unique(words.key[inside], return_inverse=True)
    sequence_ids, place = sequence(ids + 1, joined[inside])
    word_at = np.zeros(len(sequence_ids), np.int64)
    word_at[place] = inside
    for length, at, times in PhraseIndex(sequence_ids, longest).phrases():
        if length > 1:
            at = word_at[at]
            key = phrase_keys(words.key, at, length)
            often = frequent.has(key)
            found.append((at[often], np.full(int(often.sum()), length), times[often], key[often]))
    at, length, times, key = map(np.concatenate, zip(*found))
    block = (lang[words.text[at]] << BLOCK_BITS) + (mix(key) >> np.uint64(64 - BLOCK_BITS)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    blocks, begins = np.unique(block[order], return_index=True)
    for some in np.array_split(np.arange(len(blocks)), -(-len(order) // 100_000)):
        if len(some):
            to = begins[some[-1] + 1] if some[-1] + 1 < len(begins) else len(order)
            rows = order[begins[some[0]] : to]
            offsets = pa.array(np.append(begins[some], to) - begins[some[0]], pa.int32())
            yield {
                "lang": langs[blocks[some] >> BLOCK_BITS].tolist(), "block": blocks[some] & ((1 << BLOCK_BITS) - 1),
                "phrases": pa.ListArray.from_arrays(offsets, words.phrases(at[rows], length[rows])),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times[rows])),
            }


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, bits: int = BITMAP_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``times`` of all words and phrases that occur ``min_count`` times.

    Rows with length 0 and without phrase give the number of all words of a language.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    frequent = Bitmap(frequent_keys(texts.select("text", "language"), min_count, longest), bits)

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.table({"phrase": pa.array([], pa.string()), "times": pa.array([], pa.int64())})
        for batch in batches:
            more = pa.table({"phrase": batch["phrases"].flatten(), "times": batch["times"].flatten().cast(pa.int64())})
            counts = pa.concat_tables([counts, more]).group_by("phrase", use_threads=False).aggregate([("times", "sum")])
            counts = counts.select(["phrase", "times_sum"]).rename_columns(["phrase", "times"])
        counts = counts.filter(pc.or_(pc.equal(counts["phrase"], ""), pc.greater_equal(counts["times"], min_count)))
        phrase = pc.if_else(pc.equal(counts["phrase"], ""), pa.scalar(None, pa.string()), counts["phrase"])
        length = pc.fill_null(pc.add(pc.count_substring(phrase, " "), 1), 0).cast(pa.int32())
        lang = pa.repeat(key[0], len(counts))
        yield from pa.table({"lang": lang, "phrase": phrase, "length": length, "times": counts["times"]}).to_batches()

    schema = "lang string, block int, phrases array<string>, times array<int>"
    blocks = map_texts(texts, lambda batch: _count_phrases(batch, frequent, longest), schema, SHARD_BYTES)
    counted = blocks.groupBy("lang", "block").applyInArrow(add_up, "lang string, phrase string, length int, times long")
    return Scratch(docs.sparkSession).store(counted, "phrases")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``).

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its two
    parts), ``n`` (words of the language) and ``score``, the integer part of 1000 a n / (l r) at
    the cut where that is lowest. Phrases that a longer one covers are left out.
    """
    counted = count_phrases(docs, min_count, longest)
    words = F.split("phrase", " ")

    def part(first: int | str, length: int | str) -> Column:
        return F.array_join(F.slice(words, F.expr(str(first)), F.expr(str(length))), " ")

    phrases = counted.where("length > 1").select("lang", "phrase", "length", F.col("times").alias("a"))
    extended = phrases.where("length > 2")
    longer = extended.select("lang", part(1, "length - 1").alias("phrase"), "a").unionByName(
        extended.select("lang", part(2, "length - 1").alias("phrase"), "a")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ended = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    cuts = open_ended.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", part(1, "cut").alias("left"), part("cut + 1", "length - cut").alias("right")
    )
    whole = counted.where("length > 0")
    total = counted.where("length = 0").select("lang", F.col("times").alias("n"))
    weighed = (
        cuts.join(whole.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(whole.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
        .join(total, "lang")
        .withColumn("score", F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    )
    best = weighed.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score"
    )


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(read_texts(spark, base_dir, "documents", DOCUMENTS))
