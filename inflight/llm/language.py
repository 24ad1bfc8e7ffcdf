"""Language identification by compression.

Text compresses best next to text of its own language. A bounded sample of each
language becomes a raw-content dictionary of a zstandard compressor; a text is
cut into pieces of a few KB, every piece is compressed with every dictionary,
and the language with the smallest total wins. Pieces keep long texts from
serving as their own dictionary, so the margin does not shrink with length. A
run of equal bytes goes in front of every piece: without it the compressor would
store very short texts as they are, and they would cost the same everywhere.
Letters are compared in lower case.

A text whose best two languages lie too close together, measured against its
length, is rejected: its language is none of those learned, or can't be told.

Null texts and texts without a letter get the language ``und``, score 0 and are
rejected. Ties go to the language that sorts first, and are rejected. If no
labelled row is given, every text gets ``und``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inflight.llm.texts import DOCUMENTS, per_text, read_texts

UNDETERMINED = "und"
SAMPLE_TEXTS = 96  # labelled texts per language that the dictionaries are made of, at most
SAMPLE_CHARS = 1500  # characters taken from each of them
PIECE_BYTES = 4096
LEAD_IN = bytes(256)
LEVEL = 6
MIN_MARGIN = 0.001  # of the text's bytes, between the best two languages

RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def language_samples(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Every language's rows fall into ``texts`` buckets by a hash of their id, and
    the smallest hash of each bucket is taken, so the sample is spread evenly,
    is the same in every run and never gathers a language's rows in one place.
    The driver receives ``texts * chars`` characters per language at most.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("key", F.xxhash64("doc_id"))
    chosen = rows.groupBy("lang", F.pmod("key", F.lit(texts)).alias("bucket")).agg(F.min("key").alias("key"))
    spare = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    samples = (
        rows.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"], "left_semi")
        .select("lang", "key", F.substring("text", F.pmod("key", spare).cast("int") + 1, F.lit(chars)).alias("text"))
        .dropDuplicates(["lang", "key"])
        .orderBy("lang", "key")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for row in samples:
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


def identify_language(
    samples: dict[str, bytes], text: str | Column = "text", min_margin: float = MIN_MARGIN
) -> Column:
    """``struct<lang, score, rejected>`` for each text.

    ``score`` is the share of the winner if every language weighs ``exp(-bytes)``:
    near 1 when it wins by several bytes, 1/k when k languages tie.
    """

    def start():
        import zstandard

        languages = sorted(samples)
        compressors = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False))

        def judge(text: str | None) -> dict:
            if not text or not languages or not any(map(str.isalpha, text)):
                return {"lang": UNDETERMINED, "score": 0.0, "rejected": True}
            data = text.lower().encode()
            pieces = [LEAD_IN + data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors])
            best = int(sizes.argmin())
            others = np.delete(sizes, best)
            margin = (others.min() - sizes[best]) / len(data) if len(others) else 1.0
            score = 1 / sum(math.exp(float(max(-700, sizes[best] - s))) for s in sizes)
            return {"lang": languages[best], "score": score, "rejected": bool(margin < min_margin)}

        return lambda texts: pa.array([judge(text.as_py()) for text in texts], RESULT)

    return per_text(start, "lang string, score double, rejected boolean", text)


def keep_known_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``docs`` without the texts whose language can't be told; all of them if no language is known."""
    if not samples:
        return docs
    judged = docs.select(F.struct("*").alias("row"), identify_language(samples, "text").alias("found"))
    return judged.where("NOT found.rejected").select("row.*")


def document_languages(spark: SparkSession, base_dir: str, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """The language of every document, learned from the labelled documents of the other folds.

    A document's fold is the CRC-32 of its id, written as text, modulo ``folds``.
    """
    docs = read_texts(spark, base_dir, "documents", DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    samples = language_samples(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), identify_language(samples).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))
