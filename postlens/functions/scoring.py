"""Turning logits into confidence and label, and the lexicon stand-in scorer.

All of it is native array arithmetic: softmax is shifted by the largest logit,
so ``[0, 1000]`` gives 1.0 instead of overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import _col


def _invalid(logits: Column) -> Column:
    return (logits.isNull() | (F.size(logits) < 1)
            | F.exists(logits, lambda x: x.isNull() | F.isnan(x)))


def softmax_confidence(logits: Column | str) -> Column:
    """Largest softmax probability; null for null, empty or NaN logits."""
    lg = _col(logits)
    top = F.array_max(lg)
    denom = F.aggregate(lg, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    return F.when(_invalid(lg), F.lit(None).cast("double")).otherwise(F.lit(1.0) / denom)


def argmax_label(logits: Column | str, positive_position: int = 2) -> Column:
    """``Pos`` when the first largest logit is at ``positive_position`` (1-based),
    else ``Neg``; null for null, empty or NaN logits."""
    lg = _col(logits)
    pos = F.array_position(lg, F.array_max(lg))
    return (F.when(_invalid(lg), F.lit(None).cast("string"))
            .when(pos == positive_position, F.lit("Pos"))
            .otherwise(F.lit("Neg")))


def rescale_confidence(predict: Column | str) -> Column:
    """``2 * predict - 1``: a confidence in [0, 1] for two classes, not a polarity."""
    return F.lit(2.0) * _col(predict) - F.lit(1.0)


def signed_sentiment(nor_predict: Column | str, label: Column | str) -> Column:
    """Confidence signed by the label: positive for ``Pos``, negative for ``Neg``."""
    return (F.when(_col(label) == "Pos", _col(nor_predict))
            .when(_col(label) == "Neg", -_col(nor_predict)))


def count_in(tok: Column, words: list[str]) -> Column:
    """Number of tokens, with repetition, that are in ``words``."""
    hits = F.size(F.filter(tok, lambda t: t.isin(words))) if words else F.lit(0)
    return F.when(tok.isNotNull(), hits.cast("bigint"))


def lexicon_logits(tok: Column, negative: list[str], positive: list[str]) -> Column:
    """Two logits ``[neg_hits, pos_hits]`` from token counts; null for null tokens."""
    return F.when(tok.isNotNull(),
                  F.array(count_in(tok, negative).cast("double"), count_in(tok, positive).cast("double")))


def score_columns(logits: Column) -> dict[str, Column]:
    """predict, label and nor_predict of a logits column."""
    predict = softmax_confidence(logits)
    return {"predict": predict, "label": argmax_label(logits), "nor_predict": rescale_confidence(predict)}
