"""Judging text quality by its nearest labelled neighbours in a latent space.

A text's terms are the pairs of neighbouring character classes it is written
in (lower-case letter, upper-case letter, digit, space, line end, each
punctuation mark) and the immediate repeats of whole words.  They tell prose
from keyword lists, shouting, symbol noise and stuck phrases in any language.
Terms are weighted and projected on the main directions of a labelled sample
(latent semantic analysis); every document then takes exact cosine products
with all sample vectors, in blocks, and its nearest neighbours vote with
their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import corpus_table, scan_texts

#: Labelled documents that vote at most; they are picked by a hash of their id.
LABELLED = 4_096
#: Dimensions of the latent space.
DIMENSIONS = 24
#: Neighbours that vote.
NEIGHBOURS = 25
#: A neighbour's weight is its similarity to this power.
SHARPNESS = 8

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Character class of each byte: line end, other space or control, lower-case or
#: other letter, upper-case letter, digit, then each punctuation mark.
CLASS_OF = np.array([0 if b == 10 else 1 if b <= 32 or b == 127 else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57
                     else 5 + PUNCTUATION.index(b) if b in PUNCTUATION else 2 for b in range(256)], dtype=np.uint16)
CLASSES = 5 + len(PUNCTUATION)
TERMS = CLASSES * CLASSES + 1


def term_weights(text: bytes | None) -> np.ndarray:
    """Square roots of the shares that a text's terms have of all its terms."""
    weights = np.zeros(TERMS, dtype=np.float32)
    if not text:
        return weights
    kinds = CLASS_OF[np.frombuffer(text, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint16(CLASSES) + kinds[1:], minlength=TERMS - 1)
    weights[:-1] = pairs / max(1, len(text) - 1)
    words = text.split()
    weights[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(weights)


@dataclass(frozen=True)
class QualityModel:
    """The latent directions, the labelled vectors in them, and the labels."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, weights: np.ndarray) -> np.ndarray:
        latent = weights @ self.directions
        length = np.linalg.norm(latent, axis=1, keepdims=True)
        return latent / np.where(length > 0, length, 1)

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(weights), self.prior)
        cosines = self.project(weights) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(float) ** SHARPNESS
        total = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, np.clip(share, 0, 1), self.prior)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the latent space and the voters on at most ``LABELLED`` labelled
    documents (``doc_id``, ``quality`` 0 or 1).  Their term weights, not their texts,
    reach the driver.  Without labels every text scores one half."""
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = scan_texts(texts, lambda: lambda part: [[term_weights(t).tobytes() for t in part]],
                      "weights binary", keep=["doc_id", "quality"]).collect()
    if not rows:
        return QualityModel(np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0), 0.5)
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["weights"]))
    weights = np.frombuffer(b"".join(bytes(r["weights"]) for r in rows), dtype=np.float32).reshape(len(rows), TERMS)
    label = np.array([r["quality"] for r in rows], dtype=float)
    _, _, directions = np.linalg.svd(weights.T @ weights)
    model = QualityModel(np.ascontiguousarray(directions[:DIMENSIONS].T), np.zeros((0, 1)), label, float(label.mean()))
    return QualityModel(model.directions, model.project(weights), label, model.prior)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) to ``docs``.  Null and empty
    texts have no neighbours and score the sample's share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scan():
        fitted = shared.value
        return lambda texts: [fitted.score(np.stack([term_weights(t) for t in texts]))]

    return scan_texts(docs, make_scan, "score double", keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents outside a held-out quarter."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, corpus_table(spark, data_dir, "labels").where(~held_out))
    return (score_quality(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
