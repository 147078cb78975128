"""Hand labels and model scores: majority votes, latest scores, agreement,
accuracy and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import scoring, wire


def votes(labels: DataFrame) -> DataFrame:
    """One vote per (post, annotator): the valid label with the latest labeled_at.
    Tied latest rows that disagree drop the vote.

    A single partial aggregation decides it: the latest (time, is_pos) and the
    latest (time, is_neg) pairs show whether both labels occur at the latest time."""
    norm = F.lower(F.trim(F.col("label")))
    valid = (labels.select("post_id", "annotator", "labeled_at",
                           F.when(norm == "pos", True).when(norm == "neg", False).alias("pos"))
             .where(F.col("pos").isNotNull()))
    agg = (valid.groupBy("post_id", "annotator")
           .agg(F.max(F.struct("labeled_at", F.col("pos"))).alias("hi"),
                F.max(F.struct("labeled_at", (~F.col("pos")).alias("neg"))).alias("lo")))
    conflict = (F.col("hi.labeled_at") == F.col("lo.labeled_at")) & F.col("hi.pos") & F.col("lo.neg")
    return (agg.select("post_id", "annotator", F.col("hi.pos").alias("pos"), conflict.alias("conflict"))
            .where(~F.col("conflict"))
            .select("post_id", "annotator", F.when(F.col("pos"), "Pos").otherwise("Neg").alias("vote")))


def majority(v: DataFrame) -> DataFrame:
    """Majority label per post; null on a tie."""
    agg = v.groupBy("post_id").agg(F.count(F.lit(1)).alias("votes"),
                                   F.count(F.when(F.col("vote") == "Pos", 1)).alias("pos_votes"))
    label = (F.when(F.col("pos_votes") > F.col("votes") - F.col("pos_votes"), "Pos")
             .when(F.col("pos_votes") < F.col("votes") - F.col("pos_votes"), "Neg"))
    return agg.select("post_id", "votes", "pos_votes", label.alias("label"))


def annotator_agreement(v: DataFrame, maj: DataFrame) -> DataFrame:
    joined = v.join(maj.select("post_id", F.col("label").alias("majority")), "post_id")
    decided = F.col("majority").isNotNull()
    agg = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count(F.when(decided, 1)).alias("decided"),
        F.count(F.when(decided & (F.col("vote") == F.col("majority")), 1)).alias("agree"))
    return agg.select("annotator", "votes", "decided",
                      F.when(F.col("decided") > 0, F.col("agree") / F.col("decided")).alias("agreement"))


def label_scores(scores: DataFrame) -> DataFrame:
    """predict, label and nor_predict of raw logits, row by row."""
    sc = scoring.score_columns(F.col("logits"))
    return scores.select("post_id", "model", "scored_at", sc["predict"].alias("predict"),
                         sc["label"].alias("label"), sc["nor_predict"].alias("nor_predict"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Each (post, model)'s latest score; ties by greatest logits (nulls lowest)."""
    agg = (scores.groupBy("post_id", "model")
           .agg(F.max(F.struct("scored_at", "logits")).alias("m"), F.count(F.lit(1)).alias("scores_seen")))
    sc = scoring.score_columns(F.col("m.logits"))
    return agg.select("post_id", "model", F.col("m.scored_at").alias("scored_at"), F.col("m.logits").alias("logits"),
                      sc["predict"].alias("predict"), sc["label"].alias("label"),
                      sc["nor_predict"].alias("nor_predict"), "scores_seen")


def confusion(pairs: DataFrame, *keys: str) -> DataFrame:
    """n, tp, fp, tn, fn and accuracy of ``predicted`` against ``actual``."""
    p, a = F.col("predicted"), F.col("actual")
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((p == "Pos") & (a == "Pos"), 1)).alias("tp"),
        F.count(F.when((p == "Pos") & (a == "Neg"), 1)).alias("fp"),
        F.count(F.when((p == "Neg") & (a == "Neg"), 1)).alias("tn"),
        F.count(F.when((p == "Neg") & (a == "Pos"), 1)).alias("fn"))
    return agg.select(*keys, "n", "tp", "fp", "tn", "fn", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))


def evaluate_models(latest: DataFrame, maj: DataFrame) -> DataFrame:
    pairs = (latest.select("post_id", "model", F.col("label").alias("predicted"))
             .join(maj.select("post_id", F.col("label").alias("actual")), "post_id")
             .where(F.col("predicted").isNotNull() & F.col("actual").isNotNull()))
    return confusion(pairs, "model")


def version_agreement(latest: DataFrame, a: str = "sent-v1", b: str = "sent-v2") -> DataFrame:
    la = latest.where((F.col("model") == a) & F.col("label").isNotNull()).select("post_id", F.col("label").alias("label_v1"))
    lb = latest.where((F.col("model") == b) & F.col("label").isNotNull()).select("post_id", F.col("label").alias("label_v2"))
    return la.join(lb, "post_id").groupBy("label_v1", "label_v2").agg(F.count(F.lit(1)).alias("posts"))


def score_drift(latest: DataFrame) -> DataFrame:
    valid = F.col("label").isNotNull()
    agg = latest.groupBy("model", wire.utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(F.col("label") == "Pos", 1)).alias("pos"),
        F.avg(F.when(valid, F.col("predict"))).alias("mean_predict"))
    return agg.select("model", "day", "scored", "valid",
                      F.when(F.col("valid") > 0, F.col("pos") / F.col("valid")).alias("pos_share"), "mean_predict")


def calibration(latest: DataFrame, gold: DataFrame) -> DataFrame:
    """Each model's mean confidence and its accuracy against settled labels, by tenth of confidence (1.0 is in the last)."""
    settled = F.lower(F.trim("label"))
    actual = gold.select("post_id", F.when(settled == "pos", "Pos").when(settled == "neg", "Neg").alias("actual")).where(F.col("actual").isNotNull())
    tenth = F.least(F.floor(F.col("predict") * 10), F.lit(9)).cast("int")
    return (latest.where(F.col("label").isNotNull()).join(actual, "post_id").groupBy("model", tenth.alias("tenth"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("predict").alias("mean_predict"),
                 F.avg((F.col("label") == F.col("actual")).cast("int")).alias("accuracy")))


def score_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of each model's confidence.
    ``percentile_approx`` keeps a bounded sketch per model; rank error is at
    most n / accuracy."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75), F.lit(0.99))
    agg = (latest.where(F.col("predict").isNotNull()).groupBy("model")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("predict", probs, accuracy).alias("q")))
    return agg.select("model", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])
