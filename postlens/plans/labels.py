"""Hand labels, model scores, the trainable classifier, token encoding and the
tagger-based adjective extraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators import classifier, labels, model, tagging
from postlens.operators.enrich import lexicon_sentiment as lexicon_scores
from postlens.operators.statuses import earliest_copy
from postlens.plans.log import enriched_messages
from postlens.plans.posts import load_lexicon
from postlens.sources import tables
from postlens.sources.wordlists import vocabulary
from postlens.workspace import cut_lineage, job_dir


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.votes(tables.sentiment_labels(spark, data_dir))


def majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.majority(_votes(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _votes(spark, data_dir)
    return labels.annotator_agreement(v, labels.majority(v))


def label_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_scores(tables.model_scores(spark, data_dir))


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.latest_scores(tables.model_scores(spark, data_dir))


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.version_agreement(latest_model_scores(spark, data_dir))


def evaluate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.evaluate_models(latest_model_scores(spark, data_dir), majority_labels(spark, data_dir))


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.score_drift(latest_model_scores(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.calibration(latest_model_scores(spark, data_dir), tables.gold_labels(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.score_quantiles(latest_model_scores(spark, data_dir))


def lexicon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = earliest_copy(tables.statuses(spark, data_dir), {"ft": text.full_text()})
    return lexicon_scores(posts, F.col("ft"), load_lexicon(spark, data_dir), ["id"])


def lexicon_scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = earliest_copy(tables.statuses(spark, data_dir), {"ft": text.full_text()})
    settled = majority_labels(spark, data_dir).where(F.col("label").isNotNull()).select(F.col("post_id").alias("id"), F.col("label").alias("actual"))
    # Only labelled posts are cleaned and scored.  Every text gets a label, so only posts without one have none.
    labelled = posts.where(F.col("ft").isNotNull()).join(settled, "id")
    scored = lexicon_scores(labelled, F.col("ft"), load_lexicon(spark, data_dir), ["id", "actual"])
    return labels.confusion(scored.select(F.col("id").alias("post_id"), F.col("label").alias("predicted"), "actual"))


def _labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``, ``ft`` (full text) and ``y`` (1 for Pos) of every post with a majority label.

    Labels are few beside posts, so posts without one go before copies are compared, and no later step sees them."""
    maj = (majority_labels(spark, data_dir).where(F.col("label").isNotNull())
           .select(F.col("post_id").alias("id"), (F.col("label") == "Pos").cast("double").alias("y")))
    return earliest_copy(tables.statuses(spark, data_dir).join(maj, "id"), {"ft": text.full_text(), "y": F.col("y")})


def fit_sentiment_classifier(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Fit the classifier on majority-labelled posts outside the hold-out
    (``id % holdout_mod == 0``), save it, and score every distinct post."""
    lex = load_lexicon(spark, data_dir)
    posts = earliest_copy(tables.statuses(spark, data_dir), {"ft": text.full_text()})
    # Only labelled posts are cleaned for the fit.
    labelled = _labelled_posts(spark, data_dir).where(F.pmod(F.col("id"), F.lit(holdout_mod)) != 0)
    # Each count of document frequencies and the writing of the vectors read the training rows; they are cleaned once.
    train = cut_lineage(classifier.features(labelled, "ft", lex).select("words", "neg_hits", "pos_hits", "y"))
    path = job_dir(spark, "fit_sentiment_classifier") + "/model"
    return classifier.score(classifier.fit(train, path), classifier.features(posts, "ft", lex), ["id"])


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = vocabulary(tables.wordpieces(spark, data_dir))
    st = tables.statuses(spark, data_dir)
    enc = st.select("id", model.encode(text.clean_text(text.full_text()), vocab).alias("e"))
    return enc.select("id", F.col("e.input_ids").alias("input_ids"), F.col("e.attention_mask").alias("attention_mask"))


def fit_bag_of_pieces(spark: SparkSession, data_dir: str, vocab: dict[str, int]) -> model.BagOfPiecesModel:
    """Fit a linear model over sub-word counts on majority-labelled posts, with
    Spark ML logistic regression; the fitted weights (one per vocabulary piece,
    a size-checked list) become the model shipped to executors."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    # A labelled post without text has nothing to learn from; it still gets a
    # score (from the bias alone) when the model is applied.
    labelled = _labelled_posts(spark, data_dir).where(F.col("ft").isNotNull())
    enc = labelled.select("y", model.encode(text.clean_text("ft"), vocab).alias("e"))
    size = max(vocab.values()) + 1
    train = enc.select(F.transform(F.filter("e.input_ids", lambda i: i > 4), lambda i: i.cast("string")).alias("toks"), "y")
    cv = CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], inputCol="toks", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.05, maxIter=100)
    fitted = lr.fit(classifier.training_rows(cv.transform(train).select("features", "y")))
    weights = np.asarray(fitted.coefficients.toArray())
    return model.BagOfPiecesModel(weights, fitted.intercept, vocab["[PAD]"], vocab["[CLS]"], vocab["[SEP]"])


def enrich_messages_model(spark: SparkSession, data_dir: str, loader: model.Loader | None = None) -> DataFrame:
    """Consumer job with a model scorer: sub-word encoding and batched inference
    on executors, then native softmax confidence and label.

    ``loader`` supplies the model, for example ``model.onnx_loader(path)``; without
    one, a linear model is fitted on the labelled posts."""
    vocab = vocabulary(tables.wordpieces(spark, data_dir))
    scorer = model.model_scorer(vocab, loader or fit_bag_of_pieces(spark, data_dir, vocab))
    return enriched_messages(tables.messages(spark, data_dir), load_lexicon(spark, data_dir), scorer)


def extract_adjectives_tagger(spark: SparkSession, data_dir: str, tagger: tagging.Tagger | None = None) -> DataFrame:
    """Adjectives kept by a part-of-speech tagger run on executors.  Without a
    ``tagger``, words that the lexicon lists as adjectives are tagged so."""
    tagger = tagger or tagging.ListTagger(load_lexicon(spark, data_dir).of("adjective"))
    st = tables.statuses(spark, data_dir)
    return st.select("id", tagging.tagged_adjectives(text.clean_text(text.full_text()), tagger).alias("adjectives"))


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

_VOTES_SQL = """
valid AS (
    SELECT post_id, annotator, labeled_at,
           CASE lower(trim(label)) WHEN 'pos' THEN 'Pos' WHEN 'neg' THEN 'Neg' END AS vote
    FROM sentiment_labels
), latest AS (
    SELECT post_id, annotator, max(labeled_at) AS labeled_at
    FROM valid WHERE vote IS NOT NULL
    GROUP BY post_id, annotator
), votes AS (
    SELECT v.post_id, v.annotator, min(v.vote) AS vote
    FROM valid v JOIN latest l
      ON v.post_id = l.post_id AND v.annotator = l.annotator AND v.labeled_at = l.labeled_at
    WHERE v.vote IS NOT NULL
    GROUP BY v.post_id, v.annotator
    HAVING count(DISTINCT v.vote) = 1
), majority AS (
    SELECT post_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'Pos') AS pos_votes,
           CASE WHEN 2 * count(*) FILTER (WHERE vote = 'Pos') > count(*) THEN 'Pos'
                WHEN 2 * count(*) FILTER (WHERE vote = 'Pos') < count(*) THEN 'Neg' END AS label
    FROM votes GROUP BY post_id
)"""

_LATEST_SCORES_SQL = """
ranked AS (
    SELECT post_id, model, scored_at, logits,
           count(*) OVER (PARTITION BY post_id, model) AS scores_seen,
           row_number() OVER (PARTITION BY post_id, model
                              ORDER BY scored_at DESC, logits DESC NULLS LAST) AS rn
    FROM model_scores
), kept AS (
    SELECT post_id, model, scored_at, logits, scores_seen,
           logits IS NULL OR len(logits) = 0
             OR len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) > 0 AS unusable
    FROM ranked WHERE rn = 1
), latest_scores AS (
    SELECT post_id, model, scored_at, logits, scores_seen,
           CASE WHEN NOT unusable THEN
             1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))) END AS predict,
           CASE WHEN NOT unusable THEN
             CASE WHEN list_position(logits, list_max(logits)) = 2 THEN 'Pos' ELSE 'Neg' END END AS label
    FROM kept
)"""

MAJORITY_LABELS_SQL = f"""
WITH {_VOTES_SQL}
SELECT post_id, votes, pos_votes, label FROM majority
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH {_VOTES_SQL}
SELECT v.annotator, count(*) AS votes, count(m.label) AS decided,
       CASE WHEN count(m.label) > 0 THEN
         CAST(count(*) FILTER (WHERE v.vote = m.label) AS DOUBLE) / count(m.label) END AS agreement
FROM votes v JOIN majority m ON v.post_id = m.post_id
GROUP BY v.annotator
"""

LATEST_MODEL_SCORES_SQL = f"""
WITH {_LATEST_SCORES_SQL}
SELECT post_id, model, scored_at, logits, predict, label, 2 * predict - 1 AS nor_predict, scores_seen
FROM latest_scores
"""

MODEL_SCORE_DRIFT_SQL = f"""
WITH {_LATEST_SCORES_SQL}
SELECT model, CAST(timezone('UTC', scored_at) AS DATE) AS day,
       count(*) AS scored, count(label) AS valid,
       CASE WHEN count(label) > 0 THEN
         CAST(count(*) FILTER (WHERE label = 'Pos') AS DOUBLE) / count(label) END AS pos_share,
       avg(predict) FILTER (WHERE label IS NOT NULL) AS mean_predict
FROM latest_scores
GROUP BY model, CAST(timezone('UTC', scored_at) AS DATE)
"""

MODEL_VERSION_AGREEMENT_SQL = f"""
WITH {_LATEST_SCORES_SQL}
SELECT a.label AS label_v1, b.label AS label_v2, count(*) AS posts
FROM latest_scores a JOIN latest_scores b ON a.post_id = b.post_id
WHERE a.model = 'sent-v1' AND b.model = 'sent-v2' AND a.label IS NOT NULL AND b.label IS NOT NULL
GROUP BY 1, 2
"""

EVALUATE_MODEL_SCORES_SQL = f"""
WITH {_VOTES_SQL}, {_LATEST_SCORES_SQL}
SELECT s.model, count(*) AS n,
       count(*) FILTER (WHERE s.label = 'Pos' AND m.label = 'Pos') AS tp,
       count(*) FILTER (WHERE s.label = 'Pos' AND m.label = 'Neg') AS fp,
       count(*) FILTER (WHERE s.label = 'Neg' AND m.label = 'Neg') AS tn,
       count(*) FILTER (WHERE s.label = 'Neg' AND m.label = 'Pos') AS fn,
       CAST(count(*) FILTER (WHERE s.label = m.label) AS DOUBLE) / count(*) AS accuracy
FROM latest_scores s JOIN majority m ON s.post_id = m.post_id
WHERE s.label IS NOT NULL AND m.label IS NOT NULL
GROUP BY s.model
"""

MODEL_CALIBRATION_SQL = f"""
WITH {_LATEST_SCORES_SQL}, settled AS (
    SELECT post_id, CASE lower(trim(label)) WHEN 'pos' THEN 'Pos' WHEN 'neg' THEN 'Neg' END AS actual FROM gold_labels
)
SELECT model, CAST(least(floor(predict * 10), 9) AS INTEGER) AS tenth, count(*) AS posts, avg(predict) AS mean_predict,
       avg(CASE WHEN label = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM latest_scores JOIN settled USING (post_id)
WHERE label IS NOT NULL AND actual IS NOT NULL
GROUP BY 1, 2
"""
