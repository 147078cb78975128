"""Finding toxic passages: maximal scoring segments over token log-odds.

Every word has a log-odds score, toxic against clean, estimated from labelled
documents with a Dirichlet prior proportional to the words' frequency, both
classes weighing the same however many documents they have.  A text is a sequence of such
scores, and its toxic passages are the maximal scoring segments, all found in
one linear pass.  How high a segment scores by chance follows an
extreme-value law (the chance of a segment of score S in n clean words is
about K*n*exp(-lambda*S)), which makes passages of texts of any length
comparable; lambda and K come from clean labelled documents set aside for it.
A document's passages add up what they score beyond chance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import corpus_table, scan_texts

#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

#: Labelled documents of each class that a model is fitted on at most.
LABELLED_PER_CLASS = 10_000
#: A word's first bytes count as a term too, so that unseen forms of a word are known by its stem.
STEM_BYTES = 4
#: Strength of the Dirichlet prior, as a share of each class's counted words.
PRIOR_SHARE = 0.05
#: A word scores its log-odds less this many standard errors, so rare words count for less.
STANDARD_ERRORS = 2.0
#: Log-odds that count as evidence. Weaker words follow language or topic and occur
#: together, so their sum would overstate what they tell.
LEAST_ODDS = 3.0
#: What each word costs a segment, so that clean text has a falling running sum.
DRIFT = 0.05
#: Expected number of chance passages per document at which the score is one half.
CHANCE_PASSAGES = 0.0005


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling words, and the extreme-value law of clean text."""

    scores: dict[bytes, float]
    other: float
    rate: float
    scale: float

    def segments(self, tokens: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments as (start, end, score), in text order.

        A word without evidence only lowers the running sum, so the pass visits
        the words that raise it and takes the sums between them from the total."""
        get, n = self.scores.get, len(tokens)
        values = np.fromiter(map(get, tokens, repeat(self.other)), dtype=float, count=n)
        stems = map(get, [t[:STEM_BYTES] for t in tokens], repeat(self.other))
        values = np.maximum(values, np.fromiter(stems, dtype=float, count=n))
        rises = np.flatnonzero(values > 0)
        if not len(rises):
            return []
        total = np.cumsum(values)
        # Each open segment: start, end, sum before it, sum at its end, and the
        # nearest earlier one with a lower sum before it, which later searches jump to.
        open_segments: list[tuple[int, int, float, float, int]] = []
        for at in rises.tolist():
            start, before, after = at, float(total[at] - values[at]), float(total[at])
            while True:
                j = len(open_segments) - 1
                while j >= 0 and open_segments[j][2] >= before:
                    j = open_segments[j][4]
                if j < 0 or open_segments[j][3] >= after:
                    open_segments.append((start, at + 1, before, after, j))
                    break
                start, _, before, _, _ = open_segments[j]
                del open_segments[j:]
        return [(s, e, high - low) for s, e, low, high, _ in open_segments]

    def score(self, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, list[tuple[int, int]]]:
        """The document's score from 0 to 1 and its significant passages."""
        if not segments:
            return 0.0, []
        chance = math.log(self.scale * n_words)
        beyond = [(self.rate * high - chance, start, end) for start, end, high in segments]
        passages = [(start, end) for x, start, end in beyond if x > -math.log(CHANCE_PASSAGES)]
        evidence = sum(x for x, _, _ in beyond if x > 0) or max(x for x, _, _ in beyond)
        return 1 / (1 + math.exp(min(700.0, -(evidence + math.log(CHANCE_PASSAGES))))), passages


def labelled_sample(labels: DataFrame) -> DataFrame:
    """At most ``LABELLED_PER_CLASS`` labelled ids of each class, picked by a hash
    of the id; a quarter of them is set aside for calibration."""
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    picked = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_PER_CLASS)
              for label in (0, 1)]
    return picked[0].unionByName(picked[1]).withColumn("calibrates", F.crc32(F.col("doc_id").cast("string")) % 7 % 4 == 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit word scores and the chance law on labelled documents (``doc_id``, ``toxic``).

    A word counts once per document, so that one text repeating itself is no
    evidence.  Counts are aggregated on the executors and only the most telling
    words reach the driver.  Without labels of both classes no word has
    evidence and every text scores 0."""
    sample = labelled_sample(labels).persist()
    text = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = F.transform(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w.cast("binary"))
    stems = F.transform(parts, lambda w: F.substring(w, 1, STEM_BYTES))
    tokens = (docs.select("doc_id", "text").join(F.broadcast(sample.where(~F.col("calibrates"))), "doc_id")
              .select("toxic", F.explode(F.array_distinct(F.concat(parts, stems))).alias("word"))
              .where(F.length("word") > 0))
    counts = tokens.groupBy("word").agg(F.sum("toxic").alias("y"), F.sum(1 - F.col("toxic")).alias("n")).persist()
    n_toxic, n_clean = (float(x or 0) for x in counts.agg(F.sum("y"), F.sum("n")).first())
    rows = []
    if n_toxic and n_clean:
        # The mean of a word's rates in both classes, so that the odds do not depend on the classes' sizes.
        prior = F.lit(PRIOR_SHARE) * (F.col("y") / n_toxic + F.col("n") / n_clean) / 2
        toxic, clean = F.col("y") + prior * n_toxic, F.col("n") + prior * n_clean
        odds = F.log(toxic / (n_toxic * (1 + PRIOR_SHARE) - toxic)) - F.log(clean / (n_clean * (1 + PRIOR_SHARE) - clean))
        sure = odds - F.lit(STANDARD_ERRORS) * F.sqrt(1 / toxic + 1 / clean)
        rows = (counts.where(odds > LEAST_ODDS).select("word", (sure - DRIFT).alias("score")).where(F.col("score") > 0)
                .orderBy(F.desc("score"), "word").collect())
    counts.unpersist()
    model = ToxicityModel({bytes(r["word"]): r["score"] for r in rows}, -DRIFT, 1.0, 1.0)
    if rows:
        clean_docs = docs.select("doc_id", "text").join(
            F.broadcast(sample.where(F.col("calibrates") & (F.col("toxic") == 0)).select("doc_id")), "doc_id")
        model = replace(model, **chance_law(scan_texts(clean_docs, lambda: segment_scores(model),
                                                       "n_words long, highs array<double>", keep=[]).collect()))
    sample.unpersist()
    return model


def segment_scores(model: ToxicityModel):
    """A scan that gives each text's length in words and the scores of its segments."""
    def scan(texts):
        tokens = [words(t) for t in texts]
        return [len(t) for t in tokens], [[high for _, _, high in model.segments(t)] for t in tokens]
    return scan


def chance_law(clean: list) -> dict[str, float]:
    """lambda and K from the segments of clean documents that the word scores have
    not seen.  Scores beyond the median fall off exponentially; lambda is the
    rate of that tail, and K sets the expected number per word.  Two unseen
    chances are added, so that few documents do not make the law too sure."""
    n_words = sum(r["n_words"] for r in clean) + 1
    highs = np.array([h for r in clean for h in r["highs"]])
    if len(highs) < 2:
        return {"rate": 1.0, "scale": 2 / n_words}
    floor = float(np.median(highs))
    tail = highs[highs >= floor] - floor
    rate = len(tail) / (float(tail.sum()) + 2.0)
    return {"rate": rate, "scale": (len(tail) + 2) / n_words * math.exp(min(50.0, rate * floor))}


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` (start and end word of every
    significant toxic passage) to ``docs``.  Null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make_scan():
        fitted = shared.value

        def scan(texts):
            found = [fitted.score(len(t), fitted.segments(t)) for t in map(words, texts)]
            return [s for s, _ in found], [[{"start": a, "end": b} for a, b in p] for _, p in found]
        return scan

    return scan_texts(docs, make_scan, "score double, passages array<struct<start: int, end: int>>", keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside a held-out fifth."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
