"""Every stage of the corpus pipeline on a small made-up table with odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_take_odd_rows(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    good = [(k, " ".join(f"word{(k * 7 + j) % 97} text{j * k % 89}" for j in range(20)) + ".", None, f"s{k % 3}", 1) for k in range(40)]
    bad = [(k, "### | *** $$$ " * 12 + str(k), "en", "s0", 1) for k in range(40, 60)]
    odd = [(60, None, None, None, None), (61, "", "en", None, 0), (62, good[3][1], "en", "s1", 1), (62, good[3][1], "en", "s1", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(good + bad + odd, schema)
    labels = [(k, int(k < 40), 0) for k in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert not kept & set(range(40, 60))
        if number < 3:
            assert set(range(40)) <= kept
        if number == 2:
            assert 62 not in kept
    assert docs.where("length > 1024").isEmpty()
