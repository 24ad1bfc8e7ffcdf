"""The whole pipeline on small corpora: what each stage keeps."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from inflight.llm.texts import BENCHMARK, DOCUMENTS

WORDS = {
    "en": "the river and old mill were where people that would think about their water during every winter",
    "de": "der alte müller und die leute dachten über ihr wasser nach wenn jeder winter kam weil nicht",
}


def invented(seed: int, lang: str = "en", n: int = 120) -> str:
    """Made-up text of one language's words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + (f"{rng.randint(10, 99)}" if rng.random() < 0.2 else "") for _ in range(n))


@pytest.fixture
def kept(spark, tmp_path, monkeypatch):
    """Runs the pipeline and tells which ids are left after each stage."""

    def run(rows, items):
        spark.createDataFrame(rows, DOCUMENTS).repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
        left = {}

        def watched(name, stage):
            def apply(spark, docs, sf_dir):
                out = stage(spark, docs, sf_dir).checkpoint()
                left[name] = {r.doc_id for r in out.select("doc_id").collect()}
                return out

            return name, apply

        monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
        out = corpus_pipeline.run(spark, str(tmp_path))
        assert {r.doc_id for r in out.collect()} == left["tokens"]
        return left

    return run


def corpus(labelled: bool):
    item = invented(999, n=40)
    texts = {i: invented(i, "en" if i % 2 else "de") for i in range(40)}
    texts |= {100: "  " + texts[1] + "\n", 101: texts[2] + " more", 102: invented(102) + " " + item + " " + invented(103), 103: None, 104: "12 34"}
    return [(i, t, ("en" if i % 2 else "de") if labelled and i < 40 else None, "s", None) for i, t in texts.items()], [(1, item)]


def test_labelled_documents(kept):
    left = kept(*corpus(True))
    clean = set(range(40))
    assert left["language"] == clean | {100, 101, 102}
    assert left["exact_dedup"] == clean - {1} | {100, 101, 102}  # the longer of two copies stays
    assert left["near_dedup"] == clean - {1} | {100, 102}
    assert left["decontamination"] == left["tokens"] == clean - {1} | {100}


def test_documents_without_language_labels(kept):
    left = kept(*corpus(False))
    assert len(left["language"]) == 45
    assert set(range(2, 40)) <= left["tokens"] and 102 not in left["tokens"]


def test_no_documents(kept):
    assert not any(kept([], []).values())
