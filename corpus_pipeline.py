"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept, is stored as Parquet and
read again, so a stage can be rerun or inspected by itself. All but the last return
the columns of ``documents``; the last adds the token ids.

A null text counts as empty: such documents have no language and go in the first
stage. Documents without an id are kept or dropped like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inflight.llm import bpe, decontamination, exact_dedup, language, near_dedup
from inflight.llm.texts import BENCHMARK, DOCUMENTS, read_texts
from inflight.operators.sinks import materialize
from inflight.session import new_table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.keep_known_languages(docs, language.language_samples(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of the documents that differ in white space only."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_texts(spark, sf_dir, "benchmark", BENCHMARK))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, verified to decode to the text again."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table of ``sf_dir``."""
    docs = read_texts(spark, sf_dir, "documents", DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_table_path(spark, f"corpus-{name}"))
    return docs
