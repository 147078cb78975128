"""Adjective extraction with a part-of-speech tagger run on executors.

A tagger is any picklable callable mapping a list of tokens to a list of
Penn-style tags.  It runs inside an Arrow-batched pandas UDF, once per batch
of texts, and tokens whose tag starts with ``JJ`` are kept (masks excluded).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import rules

Tagger = Callable[[list[str]], list[str]]


class ListTagger:
    """Tags listed adjectives ``JJ`` and everything else ``NN``: the tagger to use
    where no statistical one is supplied."""

    def __init__(self, adjectives: list[str]):
        self.adjectives = frozenset(adjectives)

    def __call__(self, tokens: list[str]) -> list[str]:
        return ["JJ" if t in self.adjectives else "NN" for t in tokens]


def tagged_adjectives(cleaned: Column, tagger: Tagger, exclude: list[str] = rules.MASK_TOKENS) -> Column:
    """Distinct tokens tagged as adjectives, sorted; null text gives null."""
    skip = frozenset(exclude)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for t in texts:
                if t is None:
                    out.append(None)
                    continue
                toks = [w for w in t.split(" ") if w]
                tags = tagger(toks)
                out.append(sorted({w for w, g in zip(toks, tags) if g.startswith("JJ") and w not in skip}))
            yield pd.Series(out)

    return _tag(cleaned)
