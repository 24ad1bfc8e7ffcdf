"""Near-duplicate detection with SetSketch registers.

A document's set holds its distinct shingles of ``shingle`` consecutive words
(A-Z read as a-z). Documents are linked when their sets have a Jaccard similarity
of at least ``percent`` / 100, and belong together when links connect them.

1. Every set gets registers: per register the smallest of its elements' random
   values, kept only as a step on an exponential scale and cut off at its end.
   Registers are mergeable, and equal in about the share of the similarity.
2. Documents with equal sets collapse to their smallest id. The registers of the
   others are banded; documents that agree in a band share a bucket.
3. A bucket's hub is its member with the fullest buckets: within a family of
   edited copies that is the text the others derive from. All members of a bucket
   meet at its hub, so every two documents that share a bucket meet somewhere.
4. There, similarity is first estimated jointly from both sketches by maximum
   likelihood, and what may pass is verified on the full sets. Members that are
   connected already need no comparison, so a family costs one look each and not
   one per pair.
5. A hub's family may be of any size. It is split into parts of bounded size, each
   with the hub; members that part of the family leaves unconnected then visit all
   other parts.
6. Connected components name the groups.

Two documents at the similarity limit share no band with a probability of 3 in a
million (24 bands of 4), less if they are more alike. Null texts and texts without
words have an empty set and are linked with nothing; with fewer words than a
shingle the whole sequence is the only element. Rows that share a ``doc_id``
count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.components import connected_components
from inflight.llm.fingerprints import flat_text, mix, word_hashes
from inflight.llm.texts import DOCUMENTS, map_texts, read_texts
from inflight.operators.calls import ship_library
from inflight.session import ensure_workspace

BANDS = 24
BAND_SIZE = 4
BASE = 1.02  # ratio of neighbouring steps of the registers' scale
STEPS = 2000  # registers are cut off at this step; log(2**32) / log(BASE) is 1120
PART_SHINGLES = 1 << 18  # shingles of one part of a hub's family

_FACTORS = mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = mix(np.arange(101, 101 + BAND_SIZE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """For each text the sorted fingerprints of its distinct shingles."""
    words, starts = word_hashes(*flat_text(texts), lower=True)
    shingles = words
    for place in range(1, shingle):
        shingles = mix(shingles[:-1] * np.uint64(3) + words[place:])
    for begin, end in zip(starts[:-1], starts[1:]):
        if end - begin >= shingle:
            yield np.unique(shingles[begin : end - shingle + 1])
        elif end > begin:
            yield mix(np.array([(words[begin:end] * np.arange(3, 3 + end - begin, dtype=np.uint64)).sum()]))
        else:
            yield np.empty(0, np.uint64)


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of fingerprints."""
    values = (elements >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(smallest, (values[at : at + 2048, None] * _FACTORS).min(axis=0), out=smallest)
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, STEPS).astype(np.uint16)


def estimated_similarity(one: np.ndarray, n_one: int, others: np.ndarray, n_others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with others: the likeliest, given registers and set sizes.

    Two registers compare as larger, equal or smaller with probabilities that
    depend on the sizes and the similarity alone.
    """
    larger = (one > others).sum(axis=1)[:, None]
    smaller = (one < others).sum(axis=1)[:, None]
    equal = others.shape[1] - larger - smaller
    u = (n_one / (n_one + n_others))[:, None]
    grid = np.linspace(0, 1, 65)[None, :-1] * np.minimum(u, 1 - u) / np.maximum(u, 1 - u)

    def differs(share):
        return -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)

    p_larger = np.maximum(differs(u - (1 - u) * grid), 1e-12)
    p_smaller = np.maximum(differs((1 - u) - u * grid), 1e-12)
    p_equal = np.maximum(1 - p_larger - p_smaller, 1e-12)
    likelihood = larger * np.log(p_larger) + smaller * np.log(p_smaller) + equal * np.log(p_equal)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def links_among(
    ids: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], order: np.ndarray, percent: int,
    ask: np.ndarray, known: np.ndarray,
) -> list[tuple[int, int]]:
    """Links that connect all documents of one part as far as similarity does.

    Documents marked in ``ask`` are taken in turn and compared with all that they
    aren't connected to. If all may ask, those connected to the first one needn't:
    whatever isn't connected to it asks them. Documents with equal ``known`` values
    are connected from the start.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    every = np.concatenate(sets)
    group = np.unique(known, return_inverse=True)[1]
    least = percent / 100 - 5 * np.sqrt(0.25 / sketches.shape[1])  # five standard errors below the limit
    found = []
    all_ask = ask.all()
    for i in order[ask[order]]:
        if all_ask and i != order[0] and group[i] == group[order[0]]:
            continue
        others = np.flatnonzero(
            (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        )
        if len(others):
            others = others[estimated_similarity(sketches[i], sizes[i], sketches[others], sizes[others]) >= least]
        for at in range(0, len(others), 256):
            some = others[at : at + 256]
            some = some[group[some] != group[i]]
            if not len(some):
                continue
            members = np.concatenate([every[ends[j] - sizes[j] : ends[j]] for j in some])
            place = np.minimum(np.searchsorted(sets[i], members), sizes[i] - 1)
            common = np.add.reduceat((sets[i][place] == members).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for j in some[100 * common >= percent * (sizes[i] + sizes[some] - common)]:
                if group[j] != group[i]:
                    found.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return found


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its group.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id in its group, its own included) and ``kept`` (whether that is the
    document itself).
    """
    ensure_workspace(docs.sparkSession)
    ship_library()

    def sketch(batch: pa.RecordBatch) -> Iterator[dict]:
        sets = list(shingle_sets(batch.column("text"), shingle))
        yield {
            "doc_id": batch.column("doc_id"),
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "sketch": [registers(s).tobytes() if len(s) else None for s in sets],
        }

    sketched = map_texts(
        docs.select("doc_id", "text"), sketch, "doc_id long, n_shingles long, set_id binary, sketch binary"
    ).checkpoint()

    # One document stands for all with the same set.
    single = (
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
        .select("set_id", "first.*")
        .checkpoint()
    )
    components = connected_components(_links(docs, single.drop("set_id"), shingle, percent))

    named = single.join(components, single["doc_id"] == components["node"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _links(docs: DataFrame, single: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents with different sets, enough to connect each group."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16)
            values = values.reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
            keys = mix((values * _BAND_FACTORS).sum(axis=2) + mix(np.arange(BANDS, dtype=np.uint64)))
            ids = np.repeat(batch.column("doc_id").to_numpy(), BANDS)
            sizes = np.repeat(batch.column("n_shingles").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(ids), pa.array(sizes)], ["band", "doc_id", "n_shingles"]
            )

    banded = single.mapInArrow(bands, "band long, doc_id long, n_shingles long")
    full = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    placed = banded.join(full, "band").checkpoint()
    fullness = placed.groupBy("doc_id").agg(F.sum("members").alias("fullness"))
    hubs = (
        placed.join(fullness, "doc_id")
        .groupBy("band")
        .agg(F.max(F.struct("fullness", F.bitwise_not("doc_id").alias("id"))).alias("best"))
        .select("band", F.bitwise_not("best.id").alias("hub"))
    )
    met = placed.join(hubs, "band").groupBy("hub", "doc_id").agg(F.first("n_shingles").alias("n_shingles")).checkpoint()
    families = met.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"), F.count("*").alias("members")
    ).where("members > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    family = met.join(families, "hub").select("hub", "doc_id", "n_shingles", "parts", part.alias("part")).checkpoint()
    texts = docs.select("doc_id", "text").join(family.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = texts.dropDuplicates(["doc_id"]).join(single.select("doc_id", "sketch"), "doc_id").checkpoint()

    # First every part with its hub, which is a member of all parts.
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    seats = family.where("doc_id <> hub").drop("n_shingles").unionByName(
        family.where("doc_id = hub").select("hub", "doc_id", "parts", every_part.alias("part"))
    )
    seats = seats.withColumns({"visit": F.lit(0), "asks": F.lit(True), "component": F.col("doc_id")})
    links = _compare(seats, texts, shingle, percent)

    # Then, in families of several parts, members not connected to the hub visit all parts,
    # in as few groups as their size allows: every group needs the whole family once more.
    wide = family.where("parts > 1")
    if wide.isEmpty():
        return links
    components = connected_components(links)
    own = wide.join(components, wide["doc_id"] == components["node"], "left").select(
        "hub", "doc_id", "n_shingles", "parts", "part", F.coalesce("component", "doc_id").alias("component")
    ).checkpoint()
    of_hub = own.where("doc_id = hub").select("hub", F.col("component").alias("hub_component"))
    lone = own.join(of_hub, "hub").where("component <> hub_component").checkpoint()
    if lone.isEmpty():
        return links
    visits = lone.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("visits")).checkpoint()
    guests = lone.join(visits, "hub").select(
        "hub", "doc_id", "component", "parts", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("visits")).alias("visit")
    ).checkpoint()
    residents = own.join(visits, "hub").select(
        "hub", "doc_id", "component", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1)).alias("visit")
    )
    seats = residents.join(guests, ["hub", "doc_id", "visit"], "left_anti").withColumn("asks", F.lit(False)).unionByName(
        guests.select("hub", "doc_id", "component", every_part.alias("part"), "visit", F.lit(True).alias("asks"))
    )
    # What is connected already goes on as one link per document.
    connected = components.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected.unionByName(_compare(seats, texts, shingle, percent))


def _compare(seats: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links found among the documents seated together at (``hub``, ``part``, ``visit``)."""

    def compare(rows: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(len(rows), -1)
        sets = list(shingle_sets(pa.concat_arrays(rows["text"].chunks), shingle))
        ids = rows["doc_id"].to_numpy()
        order = np.lexsort((ids, ids != rows["hub"].to_numpy()))
        found = links_among(ids, sketches, sets, order, percent, rows["asks"].to_numpy(), rows["component"].to_numpy())
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    seated = seats.select("hub", "part", "visit", "doc_id", "asks", "component").join(texts, "doc_id")
    return seated.groupBy("hub", "part", "visit").applyInArrow(compare, "a long, b long").checkpoint()


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    kept = near_duplicates(docs, shingle, percent).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents, on pairs of words."""
    return near_duplicates(read_texts(spark, base_dir, "documents", DOCUMENTS), shingle=2)
