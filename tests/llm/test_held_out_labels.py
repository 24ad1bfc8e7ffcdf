"""Labels of held-out documents must not reach the models."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from inflight.llm.language import document_languages
from inflight.llm.texts import DOCUMENTS, LABELS
from inflight.llm.toxicity import document_toxicity


def test_toxicity_ignores_held_out_labels(spark, small_dir, tmp_path):
    labels = spark.read.schema(LABELS).parquet(f"{small_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = []
    for name, toxic in (("as they are", F.col("toxic")), ("turned around", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))):
        folder = str(tmp_path / name)
        spark.read.parquet(f"{small_dir}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
        labels.withColumn("toxic", toxic.cast("int")).coalesce(1).write.parquet(f"{folder}/labels.parquet")
        rows = document_toxicity(spark, folder).collect()
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 10


def test_language_ignores_held_out_labels(spark, small_dir, tmp_path):
    docs = spark.read.schema(DOCUMENTS).parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs.withColumn("lang", F.when(held_out, "xx").otherwise(F.col("lang"))).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = [sorted(map(str, document_languages(spark, folder).collect())) for folder in (small_dir, str(tmp_path))]
    assert found[0] == found[1]
