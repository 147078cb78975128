"""Softmax confidence and argmax label against a NumPy statement of them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from postlens.functions import scoring


def _expected(logits):
    if logits is None or len(logits) == 0 or any(x is None or math.isnan(x) for x in logits):
        return None, None
    a = np.asarray(logits, dtype=float)
    p = np.exp(a - a.max())
    p /= p.sum()
    label = "Pos" if int(np.argmax(a)) == 1 else "Neg"
    return float(p.max()), label


def test_softmax_and_label_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in rng.normal(0, 3, 2)] for _ in range(200)]
    rows += [
        None,                       # missing logits
        [],                         # empty array
        [0.0, float("nan")],        # NaN logit
        [1.0, None],                # null element
        [0.0, 1000.0],              # would overflow without the shift
        [2.0, 2.0],                 # tie: the first largest wins, so Neg
        [5.0],                      # a single class
        [0.1, 0.7, 0.2],            # three classes, largest at the positive position
    ]
    schema = StructType([StructField("logits", ArrayType(DoubleType()))])
    df = spark.createDataFrame([(r,) for r in rows], schema)
    cols = scoring.score_columns(F.col("logits"))
    got = df.select("logits", cols["predict"].alias("predict"), cols["label"].alias("label"),
                    cols["nor_predict"].alias("nor")).collect()
    assert len(got) == len(rows)
    for r in got:
        exp_p, exp_label = _expected(r["logits"])
        if exp_p is None:
            assert r["predict"] is None and r["label"] is None and r["nor"] is None
        else:
            assert math.isclose(r["predict"], exp_p, rel_tol=1e-12)
            assert math.isclose(r["nor"], 2 * exp_p - 1, rel_tol=1e-9, abs_tol=1e-12)
            assert r["label"] == exp_label


def test_signed_sentiment_follows_label(spark):
    df = spark.createDataFrame([(0.4, "Pos"), (0.4, "Neg"), (0.4, None), (None, "Pos")], "nor double, label string")
    got = [r[0] for r in df.select(scoring.signed_sentiment("nor", "label")).collect()]
    assert got == [0.4, -0.4, None, None]


def test_lexicon_logits_count_repeats(spark):
    df = spark.createDataFrame([(["good", "bad", "good", ""],), (None,)], "tok array<string>")
    got = [r[0] for r in df.select(scoring.lexicon_logits(F.col("tok"), ["bad"], ["good"])).collect()]
    assert got == [[1.0, 2.0], None]
