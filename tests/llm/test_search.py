"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from postlens.llm import search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k=10):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * c.total() * n_docs // total))) for t in _terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc, score))
        found += [(item, rank, doc, score) for rank, (*_, doc, score) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _found(frame):
    return sorted(tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranks_match_scoring_every_document(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    assert _found(search.benchmark_sources(spark, folder)) == _ranked(
        docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())


@pytest.mark.parametrize("passes,block,first", [(2_000_000, 2_000_000, 256), (60, 300, 1)])
def test_ties_and_several_passes_and_blocks(spark, monkeypatch, passes, block, first):
    """Few words and short texts give many equal scores, also at the last rank."""
    monkeypatch.setattr(search, "PASS_CHARACTERS", passes)
    monkeypatch.setattr(search, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(search, "FIRST_READ", first)
    rng = random.Random(5)
    text = lambda most: " ".join(rng.choices(["ash", "Birch", "cedar", "élm", "fir7", "yew"], [20, 9, 6, 3, 2, 1], k=rng.randint(0, most)))
    docs, items = [(i, text(12)) for i in range(400)], [(i, text(6)) for i in range(12)]
    rng.shuffle(docs)
    # Small batches, so that small blocks fill up.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        got = _found(search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame(items, "item_id long, text string")))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _ranked(docs, items)


def test_odd_queries_and_documents(spark, odd_documents):
    items = spark.createDataFrame([("a", "harbour harbour WALL", 1), ("a", "harbour harbour WALL", 1), ("b", None, 1), ("c", "", 1), ("d", "?!", 1),
                                   (None, "Häuser", 1), ("e", "unheard", 1)], "item_id string, text string, score int")
    rows = search.rank_documents(odd_documents, items).collect()
    assert sorted((r.item_id or "", r["rank"], r.doc_id) for r in rows) == [("", 1, 6), ("a", 1, 1), ("a", 2, 1), ("a", 3, 2), ("a", 4, None)]
    assert search.rank_documents(odd_documents.limit(0), items).count() == 0
    assert search.rank_documents(odd_documents, items.limit(0)).count() == 0
