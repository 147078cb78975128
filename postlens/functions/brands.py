"""Brand assignment and tracked-phrase matching on raw text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions import rules
from postlens.functions.text import _col, alternation


def word_start_pattern(keywords: list[str]) -> str:
    """Java pattern: any keyword, ignoring ASCII case, at a word start."""
    return "(?i)(?<![A-Za-z0-9])" + alternation(keywords)


def mentions_any(c: Column | str, keywords: list[str]) -> Column:
    """True when a keyword starts a word of the text; false for null text."""
    return F.coalesce(_col(c).rlike(word_start_pattern(keywords)), F.lit(False))


def classify_brand(c: Column | str,
                   apple: list[str] = rules.APPLE_KEYWORDS,
                   samsung: list[str] = rules.SAMSUNG_KEYWORDS) -> Column:
    """``apple`` when an Apple keyword starts a word, else ``samsung`` when a
    Samsung keyword does, else ``other``.  Null or empty text gives ``other``."""
    return (F.when(mentions_any(c, apple), F.lit("apple"))
            .when(mentions_any(c, samsung), F.lit("samsung"))
            .otherwise(F.lit("other")))


def classify_brand_compat(c: Column | str) -> Column:
    """The original rule: ``apple`` on any substring hit in the lower-cased text,
    ``samsung`` for everything else, null and empty text included."""
    low = F.lower(_col(c))
    hit = F.lit(False)
    for term in rules.COMPAT_APPLE_SUBSTRINGS:
        hit = hit | F.coalesce(low.contains(term), F.lit(False))
    return F.when(hit, F.lit("apple")).otherwise(F.lit("samsung"))


def has_token(c: Column | str, word: str) -> Column:
    """True when ``word`` is one of the text's tokens: a maximal run of ASCII
    letters and digits, compared ignoring case.  One regex scan, no arrays."""
    return _col(c).rlike("(?i)(?<![A-Za-z0-9])" + re.escape(word) + "(?![A-Za-z0-9])")


def phrase_matches(c: Column | str, phrase: str) -> Column:
    """All words of the phrase are among the text's tokens, in any order."""
    cond = F.lit(True)
    for word in phrase.split():
        cond = cond & has_token(c, word)
    return cond


def minimal_phrases(phrases: list[str]) -> list[str]:
    """Phrases whose word set contains no other phrase's word set.  Matching any
    phrase is the same as matching one of these, with fewer scans."""
    sets = [frozenset(p.split()) for p in phrases]
    keep = []
    for p, s in zip(phrases, sets):
        if not any(o < s for o in sets) and p not in keep:
            keep.append(p)
    return keep


def matches_tracked_phrase(c: Column | str, phrases: list[str] = rules.TRACKED_PHRASES) -> Column:
    """True when the text's tokens hold all words of at least one phrase.
    Null text never matches."""
    cond = F.lit(False)
    for phrase in minimal_phrases(phrases):
        cond = cond | phrase_matches(c, phrase)
    return F.coalesce(cond, F.lit(False))


def matched_phrases(c: Column | str, phrases: list[str] = rules.TRACKED_PHRASES) -> Column:
    """Array of the phrases whose words all occur among the text's tokens."""
    words = sorted({w for p in phrases for w in p.split()})
    flags = F.struct(*[has_token(c, w).alias(f"w{i}") for i, w in enumerate(words)])
    index = {w: i for i, w in enumerate(words)}
    hits = []
    for p in phrases:
        cond = F.lit(True)
        for w in p.split():
            cond = cond & flags[f"w{index[w]}"]
        hits.append(F.when(cond, F.lit(p)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def is_english(lang: Column | str) -> Column:
    """Language tag equals ``en`` after trimming spaces, ignoring case."""
    return F.coalesce(F.lower(F.trim(_col(lang))) == "en", F.lit(False))
