"""Word-cloud terms: adjectives by lexicon, product terms by phrase start."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions import rules
from postlens.functions.text import _col, tokens


def adjectives(cleaned: Column | str, adjective_terms: list[str],
               exclude: list[str] = rules.MASK_TOKENS) -> Column:
    """Distinct tokens of cleaned text found in the adjective list, masks excluded,
    sorted ascending.  Null text gives null."""
    allowed = sorted(set(adjective_terms) - set(exclude))
    tok = tokens(cleaned)
    if not allowed:
        return F.when(tok.isNotNull(), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(tok, lambda t: t.isin(allowed))))


def products(cleaned: Column | str, terms: list[str] = rules.PRODUCT_TERMS) -> Column:
    """Product terms that occur in cleaned text at its start or right after a
    space (the end is free, nested terms all count), sorted ascending."""
    c = _col(cleaned)
    ordered = F.array(*[F.lit(t) for t in sorted(set(terms))])
    hits = F.filter(ordered, lambda t: c.startswith(t) | c.contains(F.concat(F.lit(" "), t)))
    return F.when(c.isNotNull(), hits)


def wordcloud(adj: Column, prod: Column) -> Column:
    """Distinct union of adjectives and products, sorted by code point."""
    return F.array_sort(F.array_union(adj, prod))
