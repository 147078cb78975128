"""Scoring by word pieces against encoding and summing every text on its own."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators import model, piece_scores
from postlens.plans import store
from postlens.sources import tables
from postlens.sources.wordlists import vocabulary

VOCABULARY = {p: i for i, p in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "bad", "phone", "##s", "##y"])}
WEIGHTS = [(0, 9.0, 9.0), (1, 0.25, 0.0), (2, 0.5, 0.0), (3, 0.0, 1.0), (4, 0.0, 2.0), (5, 4.0, 0.0), (7, 0.0, 0.125)]


@pytest.mark.parametrize("share", [1e-4, 0.1, 1.0])
def test_logits_add_up_the_pieces_in_reach(spark, monkeypatch, share):
    monkeypatch.setattr(piece_scores, "COMMON_SHARE", share)
    texts = [("a", "good phones"), ("b", ""), ("c", "bad good good good bad"), ("d", None), ("e", "goodsys bad"), ("f", "zebra")]
    found = piece_scores.piece_logits(spark.createDataFrame(texts, "k string, tweet string"), "k", VOCABULARY,
                                      spark.createDataFrame(WEIGHTS, "piece_id long, neg double, pos double"), seq_len=6)
    # Four pieces fit, so the last word of "c" and of "e" count no more.
    assert {r.k: r.logits for r in found.collect()} == {
        "a": [0.5, 3.125], "b": [0.5, 1.0], "c": [4.5, 7.0], "e": [0.5, 3.25], "f": [0.75, 1.0]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_documents_match_their_own_encoding(spark, data_root, name):
    folder = os.path.join(data_root, name)
    weights = {r.piece_id: (r.neg, r.pos) for r in tables.sentiment_model(spark, folder).collect()}
    encoded = tables.post_store(spark, folder).select("*", model.encode(text.clean_text("raw_tweet"), vocabulary(tables.wordpieces(spark, folder))).alias("e"))
    want = {}
    for r in encoded.collect():
        if r.e is None or r.e.input_ids is None:
            want[r._id] = (r.post_id, None, None, None, r.label, None)
            continue
        neg, pos = (sum(weights.get(i, (0, 0))[side] for i, m in zip(r.e.input_ids, r.e.attention_mask, strict=True) if m) for side in (0, 1))
        label, sure = "Pos" if pos > neg else "Neg", 1 / (1 + math.exp(-abs(pos - neg)))
        want[r._id] = (r.post_id, pytest.approx(sure), label, pytest.approx(2 * sure - 1), r.label, None if r.label is None else label != r.label)
    got = {r._id: tuple(r)[1:] for r in store.rescore_post_store(spark, folder).collect()}
    assert got == want
    assert any(r[5] for r in got.values())


def test_other_weights_change_the_result(spark, small_dir):
    docs, vocab = tables.post_store(spark, small_dir), vocabulary(tables.wordpieces(spark, small_dir))
    weights = tables.sentiment_model(spark, small_dir)
    turned = weights.select("piece_id", F.col("pos").alias("neg"), F.col("neg").alias("pos"))
    one, other = ({r._id: r.label for r in piece_scores.rescore(docs, vocab, w).collect()} for w in (weights, turned))
    assert sum(one[i] != other[i] for i in one) > 0.9 * len(one)
