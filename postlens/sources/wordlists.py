"""Word lists (lexicon, sub-word vocabulary) as bounded in-expression constants.

A word list is a small dimension table.  Rather than joining every token of
every post against it (an explode, a join and a re-aggregation, each a shuffle
of the largest table), the list is read once, its size is checked against a
hard bound, and it becomes a literal set inside the column expression, where
``IN`` turns into a hash-set lookup.  A list over the bound raises instead of
silently shipping an unbounded table to the driver and every task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import rules

MAX_LIST_TERMS = 200_000


class WordListTooLarge(ValueError):
    """A word list exceeds the bound for in-expression constants."""


def _bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise WordListTooLarge(f"{what} has more than {limit} entries")
    return rows


@dataclass(frozen=True)
class Lexicon:
    """Terms by kind.  Word kinds are trimmed and lower-cased; symbol kinds
    (emoticons, emoji) are trimmed and keep their case."""

    terms: dict[str, list[str]] = field(default_factory=dict)

    def of(self, *kinds: str) -> list[str]:
        out: set[str] = set()
        for k in kinds:
            out.update(self.terms.get(k, []))
        return sorted(out)

    @classmethod
    def from_table(cls, df: DataFrame, limit: int = MAX_LIST_TERMS) -> "Lexicon":
        kind = F.lower(F.trim(F.col("kind")))
        term = F.when(kind.isin(rules.WORD_KINDS), F.lower(F.trim(F.col("term")))).otherwise(F.trim(F.col("term")))
        norm = (df.select(kind.alias("kind"), term.alias("term"))
                .where(F.col("term").isNotNull() & (F.col("term") != "") & F.col("kind").isNotNull())
                .distinct())
        terms: dict[str, set[str]] = {}
        for r in _bounded_collect(norm, limit, "lexicon"):
            terms.setdefault(r["kind"], set()).add(r["term"])
        return cls({k: sorted(v) for k, v in terms.items()})


def vocabulary(df: DataFrame, limit: int = MAX_LIST_TERMS) -> dict[str, int]:
    """Sub-word vocabulary ``piece -> piece_id`` from a wordpieces table."""
    rows = _bounded_collect(df.select("piece", "piece_id").where(F.col("piece").isNotNull()), limit, "vocabulary")
    return {r["piece"]: int(r["piece_id"]) for r in rows}
