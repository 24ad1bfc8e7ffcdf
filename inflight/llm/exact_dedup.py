"""Exact de-duplication that survives texts copied into a large share of all rows.

Texts are equal when they are identical without their ASCII white space. Of
equal texts the row with the longest original text stays, then the one with the
smallest ``doc_id``.

One text may fill a third of a corpus, so equal texts can't simply meet in one
task. A frequent-items summary (Misra-Gries counters, mergeable and of fixed
size) names the texts that may be heavy hitters. Their exact counts and winners
come from a partially aggregated count and are broadcast, at most ``heavy`` rows,
so their copies are settled where they are read. The other texts, each of them
now a bounded share of the rows, are shuffled by digest. Built-in functions only.

Null texts count as empty, and all empty texts are equal. Rows that share a
``doc_id`` are one document given twice: they count as copies and stay or go
together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inflight.llm.texts import DOCUMENTS, read_texts
from inflight.session import ensure_workspace

HEAVY_TEXTS = 1024
COUNTERS = 8192
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: str) -> Column:
    """The text without its ASCII white space; null becomes empty."""
    column = F.coalesce(F.col(text), F.lit(""))
    for space in WHITE_SPACE:
        column = F.replace(column, F.lit(space), F.lit(""))
    return column


def exact_duplicates(docs: DataFrame, heavy: int = HEAVY_TEXTS, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), saying which copy stays.

    Returns ``doc_id``, ``keep_id`` (the document that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space).
    """
    ensure_workspace(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        F.unhex(F.sha2(normalised("text"), 256)).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("size"),
    ).checkpoint()
    # The winner has the largest (size, ~doc_id); the complement reverses the order of ids.
    best = F.max(F.struct("size", F.bitwise_not("doc_id").alias("id")))

    candidates = (
        rows.agg(F.expr(f"approx_top_k(xxhash64(digest), {heavy}, {counters})").alias("top"))
        .select(F.explode("top.item").alias("key"))
    )
    winners = (
        rows.join(F.broadcast(candidates), F.xxhash64("digest") == F.col("key"), "left_semi")
        .groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
    )
    settled = rows.join(F.broadcast(winners), "digest", "left").checkpoint()

    same = Window.partitionBy("digest")
    rest = (
        settled.where("group_size IS NULL")
        .withColumn("best", best.over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    keep_id = F.bitwise_not("best.id")
    return (
        settled.where("group_size IS NOT NULL")
        .unionByName(rest)
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            "group_size",
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_texts(spark, base_dir, "documents", DOCUMENTS))
