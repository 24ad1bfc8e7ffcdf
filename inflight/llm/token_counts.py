"""Token counts of whole texts, for budgets and length limits.

Only lengths leave the workers. Batches hold about equal numbers of bytes, long
texts are cut at boundaries that no token crosses, and of all the pieces of a
batch each distinct one is encoded once.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm import pieces
from inflight.llm.texts import DOCUMENTS, per_text, read_texts

ENCODE_BYTES = 1 << 20  # bytes given to the tokenizer at once


def count_tokens(vocabulary: str, text: str | Column = "text") -> Column:
    """Number of tokens (long) of each text.

    ``vocabulary`` is a local file: ``.json`` of the tokenizers library or
    ``.model`` of sentencepiece. The executors receive its content and need no
    copy. Special tokens are not added; those written in a text count as the
    library counts them.
    """
    content = Path(vocabulary).read_bytes()
    start = _sentencepiece if vocabulary.endswith(".model") else _tokenizers
    return per_text(lambda: start(content), "long", text)


def _tokenizers(content: bytes) -> Callable[[pa.Array], pa.Array]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> np.ndarray:
        found, at = [], 0
        ends = np.cumsum([len(t) for t in texts])
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + ENCODE_BYTES, side="right")))
            found += [len(e) for e in tokenizer.encode_batch_fast(texts[at:to], add_special_tokens=False)]
            at = to
        return np.array(found, np.int64)

    def count(texts: pa.Array) -> pa.Array:
        if not _cuts_before_space(content):
            return pa.array(lengths([t or "" for t in texts.to_pylist()]))
        found = pieces.cut(texts)
        each = lengths(found.distinct)
        return pa.array(pieces.sum_per_text(each[found.which], found.texts))

    return count


def _cuts_before_space(content: bytes) -> bool:
    """Whether texts may be cut before white space: byte-level splitting, nothing added in front."""
    import json

    settings = json.loads(content)
    splitter = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in settings["added_tokens"]
        )
    )


def _sentencepiece(content: bytes) -> Callable[[pa.Array], pa.Array]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) for ids in processor.encode([t or "" for t in texts.to_pylist()], num_threads=1)], pa.int64())

    return count


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; ``vocabulary`` defaults to byte_bpe_50k.json in ``$TOKENIZER_DIR``."""
    import os

    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_texts(spark, base_dir, "documents", DOCUMENTS), vocabulary)
