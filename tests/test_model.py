"""Supplied models and taggers, with weights and texts made up for the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import model, tagging
from postlens.plans import labels
from postlens.sources.schemas import SENTIMENT_LABEL, STATUS

VOCABULARY = {p: i for i, p in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]", "good", "bad", "phone", "##s"])}


def test_encoding_pads_cuts_and_keeps_nulls(spark):
    texts = ["good phones", "", "good good good good good", "zzz", None]
    rows = (spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", model.encode(F.col("t"), VOCABULARY, 6).alias("e"))
            .orderBy("i").collect())
    assert [r.e.input_ids if r.e else None for r in rows] == [
        [2, 5, 7, 8, 3, 0], [2, 3, 0, 0, 0, 0], [2, 5, 5, 5, 5, 3], [2, 1, 3, 0, 0, 0], None]
    assert rows[0].e.attention_mask == [1, 1, 1, 1, 1, 0]


def test_padding_does_not_come_from_python(spark, capsys):
    texts = [None, None, "good phones", "", None, "good phones", " bad  zzz", "good good good good good"]
    encoded = (spark.createDataFrame(list(enumerate(texts)), "i int, t string").coalesce(1).select("i", model.encode(F.col("t"), VOCABULARY, 6).alias("e"))
               .select("i", "e.input_ids", "e.attention_mask"))
    encoded.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "array_repeat" in plan
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        rows = encoded.orderBy("i").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.input_ids for r in rows] == [None, None, [2, 5, 7, 8, 3, 0], [2, 3, 0, 0, 0, 0], None, [2, 5, 7, 8, 3, 0], [2, 6, 1, 3, 0, 0], [2, 5, 5, 5, 5, 3]]
    assert [r.attention_mask for r in rows] == [r.input_ids and [1] * n + [0] * (6 - n) for r, n in zip(rows, [0, 0, 5, 2, 0, 5, 4, 6])]


def test_model_with_fixed_weights(spark):
    def loader():
        def predict(ids, mask):
            assert ids.shape == mask.shape and ids.shape[1] == 8
            return np.stack([(ids == 6).sum(axis=1), (ids == 5).sum(axis=1)], axis=1)
        return predict

    texts = ["good good bad", "bad", None, "phone"] * 5
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = (model.model_scorer(VOCABULARY, loader, 8)(spark.createDataFrame(list(enumerate(texts)), "i int, tweet string").coalesce(1))
                .orderBy("i").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.logits for r in rows] == [[1.0, 2.0], [1.0, 0.0], None, [0.0, 0.0]] * 5


def test_only_tagged_adjectives_stay(spark):
    df = spark.createDataFrame([(0, "great battery today great usertag"), (1, ""), (2, None)], "i int, t string")
    listed = df.select("i", tagging.tagged_adjectives(F.col("t"), tagging.ListTagger(["great"])).alias("a")).orderBy("i").collect()
    assert [r.a for r in listed] == [["great"], [], None]
    supplied = df.select("i", tagging.tagged_adjectives(F.col("t"), lambda words: ["JJR" if w == "today" else "NN" for w in words]).alias("a"))
    assert supplied.orderBy("i").first().a == ["today"]


def test_only_labelled_posts_are_encoded_for_the_fit(spark, tmp_path, monkeypatch):
    when = datetime(2024, 3, 1)
    posts = [(i, when, "en", None if i == 3 else "good phone" if i % 2 else "bad phone", None, (i, "a", 1), None, None) for i in range(40)]
    votes = [(i, "ann", "pos" if i % 2 else "neg", when) for i in range(10)]
    spark.createDataFrame(posts, STATUS).write.parquet(f"{tmp_path}/statuses.parquet")
    spark.createDataFrame(votes, SENTIMENT_LABEL).write.parquet(f"{tmp_path}/sentiment_labels.parquet")
    encoded, encode = spark.sparkContext.accumulator(0), model.encode

    @F.udf("string")
    def counted(t):
        encoded.add(1)
        return t

    monkeypatch.setattr(model, "encode", lambda t, vocab: encode(counted(t), vocab))
    predict = labels.fit_bag_of_pieces(spark, str(tmp_path), VOCABULARY)()
    assert encoded.value == 9
    ids = np.array([[2, 5, 7, 3], [2, 6, 7, 3]])
    assert (predict(ids, np.ones_like(ids)).argmax(axis=1) == [1, 0]).all()
