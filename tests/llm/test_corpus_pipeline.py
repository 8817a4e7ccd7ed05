"""Stages of the corpus pipeline on rows that repeat or lack an id."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def run_stages(spark, tmp_path):
    def run(docs, stages):
        for n, stage in enumerate(stages):
            stage(spark, docs, "").write.parquet(f"{tmp_path}/{n}")
            docs = spark.read.parquet(f"{tmp_path}/{n}")
        return docs.collect()

    return run


def made_up_texts(n):
    """Texts of random words, for the test."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(500)]
    return [" ".join(draw.choices(words, k=60 + i)) for i in range(n)]


def test_every_row_is_decided_once(spark, run_stages):
    texts = made_up_texts(24)
    # ids 0 to 9, one id for two texts, and texts without an id; the table is loaded twice
    ids = [*range(10), 10, 10, *[None] * 12]
    rows = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = [corpus_pipeline.known_language, corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.mixed]
    found = run_stages(docs, stages)
    assert sorted((r.text, r.doc_id) for r in found) == sorted(zip(texts, ids))


def test_mix_takes_whole_texts(spark, run_stages):
    texts = made_up_texts(40)
    docs = spark.createDataFrame([(i, i, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts)], "row_id long, doc_id long, text string, lang string, source string, n_chars long")
    found = run_stages(docs, [corpus_pipeline.mixed])
    assert found and all(r.text == texts[r.doc_id] for r in found)
