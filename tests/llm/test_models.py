"""Vector search against exact search, and the learnt scorers by held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postlens.llm import neighbours, quality, toxicity


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_neighbours_recall(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [(r.vec_id, np.array(r.embedding, dtype=float)) for r in
            spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect() if r.embedding and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    found = {}
    for r in neighbours.similar_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for query, q in rows:
        if query % 100 == 0:
            best = sorted((float(np.sqrt(((v - q) ** 2).sum())), i) for i, v in rows if i != query)[:10]
            assert [s for _, s in found[query]] == sorted(s for _, s in found[query])
            hits += len({i for _, i in best} & {i for i, _ in found[query]})
            total += len(best)
    assert hits >= 0.9 * total


def test_neighbour_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [1.0, None]), (None, [1.0, 0.0]), (8, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 2 ** 0.5), (2, 3, 2 ** 0.5)]
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_are_one_query_and_one_neighbour(spark):
    rows = [(0, [0.0, 1.0]), (0, [0.0, 1.0]), (0, [5.0, 5.0])] + [(i, [float(i), 1.0]) for i in range(1, 30) for _ in range(3)] + [(7, [0.5, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for parts in (1, 5):
        found = neighbours.nearest_neighbours(vectors.repartition(parts), vectors.where("vec_id = 0")).orderBy("rank").collect()
        # Id 7 counts at its nearest vector.
        assert [(r.vec_id, r.score) for r in found] == [(7, 0.5)] + [(i, float(i)) for i in (1, 2, 3, 4, 5, 6, 8, 9, 10)]


def _held_out(spark, folder, job, label):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = job(spark, folder).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]


def test_quality_on_held_out_documents(spark, data_root):
    pairs = _held_out(spark, os.path.join(data_root, "sf0.01"), quality.document_quality, "quality")
    assert np.mean([p == y for p, y in pairs]) >= 0.97


def test_toxicity_on_held_out_documents(spark, data_root):
    pairs = _held_out(spark, os.path.join(data_root, "sf0.1"), toxicity.document_toxicity, "toxic")
    # A few labelled documents hold no telling word at all.
    assert np.mean([p for p, y in pairs if y == 1]) >= 0.8
    assert np.mean([p for p, y in pairs if y == 0]) <= 0.02


@pytest.mark.parametrize("clean_share", [1, 8])
def test_toxic_words_are_found_at_any_class_ratio(spark, clean_share):
    rng = np.random.default_rng(4)
    # Made-up words stand for insults; toxic texts are a little longer than clean ones.
    insults, common = [f"zz{i}rude" for i in range(5)], [f"{i}word" for i in range(1000, 1400)]
    rows = [(i, " ".join([*rng.choice(common, 44 if toxic else 40, replace=False), *(rng.choice(insults, 3, replace=False) if toxic else [])]), toxic)
            for i, toxic in enumerate([1] * 300 + [0] * 300 * clean_share)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    assert {w.encode() for w in insults} <= set(model.scores)
    assert not any(w.encode() in model.scores for w in common)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) >= 0.98


def test_segments_are_maximal():
    rng = np.random.default_rng(3)
    model = toxicity.ToxicityModel({b"bad": 1.0, b"vile": 2.5}, -0.7, 1.0, 1.0)
    def brute(values, start):
        """The best segment, then the same left and right of it."""
        sums = np.concatenate(([0], np.cumsum(values)))
        best = max(((sums[b] - sums[a], -(b - a), a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        a, b = best[2:]
        return brute(values[:a], start) + [(start + a, start + b)] + brute(values[b:], start + b)
    for _ in range(40):
        tokens = rng.choice([b"bad", b"vile", b"and", b"the"], size=25, p=[.2, .1, .4, .3]).tolist()
        values = np.array([model.scores.get(t, model.other) for t in tokens])
        assert [(a, b) for a, b, _ in model.segments(tokens)] == brute(values, 0)


def test_scorers_without_labels_and_with_odd_rows(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (7, 0, 0), (None, 1, 1), (6, None, None)], none.schema)
    for labels in (none, some):
        good = quality.score_quality(odd_documents, quality.fit_quality(odd_documents, labels))
        toxic = toxicity.score_toxicity(odd_documents, toxicity.fit_toxicity(odd_documents, labels))
        for scored in (good, toxic):
            rows = scored.collect()
            assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
