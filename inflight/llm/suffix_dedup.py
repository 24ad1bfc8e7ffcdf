"""Removing strings of bytes that occur more than once, by grouping their windows.

Two places of a corpus repeat each other when the ``window`` bytes that start there
are equal. Such windows are grouped by an anchor within them, then by what surrounds
it, and one by one only where surroundings differ; suffixes are not put in order (see
:mod:`inflight.llm.repeats`). Windows are compared by fingerprints.

Texts are compared as UTF-8 bytes; null texts count as empty, and texts shorter
than a window stay whole. A removed stretch may end within a character, so what is
left is returned as binary. Rows that share a ``doc_id`` count as further
occurrences of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.fingerprints import flat_text
from inflight.llm.repeats import covered_symbols, letters, repeated_spans, with_key
from inflight.llm.texts import DOCUMENTS, map_texts, read_texts

WINDOW = 200
GRAM = 100  # bytes of an anchor


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Each document's bytes without those that any repeated window covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches
    removed) and ``kept`` (binary, the other bytes).
    """
    docs = with_key(docs)
    spans = repeated_spans(docs, letters, window, gram)

    def remove(batch: pa.RecordBatch) -> Iterator[dict]:
        data, starts = flat_text(batch.column("text"))
        rows = []
        for a, b, spans in zip(starts, starts[1:], batch.column("spans")):
            gone = covered_symbols(spans, b - a)
            stretches = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append((b - a, int(gone.sum()), stretches, data[a:b][~gone].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows)
        yield {"doc_id": batch.column("doc_id"), "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "kept": kept}

    joined = docs.join(spans, "doc", "left").select("doc_id", "text", "spans")
    return map_texts(joined, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes removed from every document, and the SHA-256 of what is left."""
    cleaned = remove_repeated_strings(read_texts(spark, base_dir, "documents", DOCUMENTS))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
