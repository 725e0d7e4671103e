"""The stages in a row, over tables built here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeiourstlnm", k=rng.randrange(2, 9))) for _ in range(600)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(70, 200))) for _ in range(300)]
    for i in range(0, 100, 4):  # made-up insults
        texts[i] = "blorgface " + texts[i] + " zwickhead"
    texts[101] = " ".join(w + "%%%" for w in texts[101].split())
    texts[102] = "too short"
    texts[104] = texts[103] + " end"
    texts[105] += " password=ab12cd34ef56ab78 ."  # made up
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)] + [(None, None, None, None, None), (1000, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 100 and i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, str(tmp_path)).checkpoint()
        assert new.columns == docs.columns and new.schema == docs.schema
        docs = new
        left.append({r.doc_id for r in docs.collect()})
    clean = {i for i in range(300) if i >= 100 or i % 4}
    assert left[0] == clean | {None, 1000} and left[1] == clean - {101, 102} and left[2] == left[3] == clean - {101, 102, 104}
    masked = docs.where("doc_id = 105").first()
    assert masked.text.endswith(" [secret] .") and masked.n_chars == len(masked.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left[3]
