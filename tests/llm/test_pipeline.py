"""The corpus pipeline stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert 0 < docs.count() <= n
        n = docs.count()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert docs.where("copies < 1").count() == 0


def test_one_row_of_each_near_copy_stays(spark):
    # Made-up texts of 40 words each.
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, first), (1, first), (2, second), (2, first + " more"), (None, second), (None, third), (None, third), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, second), (None, third), (3, None)], key=str)


def test_empty_documents(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0
