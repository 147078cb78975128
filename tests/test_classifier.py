"""The trained classifier against the lexicon scorer on held-out hand labels.

Posts with ``id % 5 == 0`` are never used for training; on them the trained
model must be at least as accurate as the lexicon scorer, and every distinct
post gets exactly one score.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postlens.operators import classifier
from postlens.plans import labels
from postlens.sources import tables


def test_trained_model_beats_lexicon_on_held_out_posts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = labels.fit_sentiment_classifier(spark, d)
    ids = tables.statuses(spark, d).select("id").distinct().count()
    assert scored.count() == ids
    assert scored.where((F.col("predict") < 0.5) | (F.col("predict") > 1.0)).count() == 0
    assert scored.where(~F.col("label").isin("Pos", "Neg")).count() == 0

    maj = labels.majority_labels(spark, d).where(F.col("label").isNotNull())
    held = maj.where(F.pmod(F.col("post_id"), F.lit(5)) == 0).select(F.col("post_id").alias("id"),
                                                                      F.col("label").alias("actual"))
    lex = labels.lexicon_labels(spark, d).select("id", F.col("label").alias("lexicon"))
    rows = (held.join(scored.select("id", F.col("label").alias("model")), "id")
            .join(lex, "id").collect())
    assert rows
    model_hits = sum(r["model"] == r["actual"] for r in rows)
    lexicon_hits = sum(r["lexicon"] == r["actual"] for r in rows)
    assert model_hits >= lexicon_hits


def test_passes_of_the_fit_do_not_grow_with_the_tasks_behind_few_rows(spark):
    rows = [(["good", "phone"] if i % 2 else ["bad", "phone"], float(1 - i % 2), float(i % 2), float(i % 2)) for i in range(60)]
    train = spark.createDataFrame(rows, "words array<string>, neg_hits double, pos_hits double, y double").repartition(6)
    context = spark.sparkContext
    context.setJobGroup("fit", "fit")
    try:
        fitted = classifier.fit(train)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("fit") for s in tracker.getJobInfo(job).stageIds]
    passes = [s.numTasks for s in stages if s and "RDDLossFunction" in s.name]
    assert passes and set(passes) == {1}
    scored = classifier.score(fitted, train, ["y"])
    assert scored.where((F.col("label") == "Pos") != (F.col("y") == 1)).count() == 0
