"""Text cleaning as one composed column expression.

Two profiles:

* ``clean_text`` (standard): masks mentions and links, repairs mis-decoded
  apostrophes, expands contractions and slang as whole words ignoring case,
  cuts runs of three or more equal non-digit characters to two, turns every
  character outside ``[A-Za-z0-9]`` into a space, collapses spaces, trims and
  lower-cases.  The result always matches ``[a-z0-9 ]*``.
* ``clean_text_compat``: the original rewrite chain with its quirks, for text
  that must match what an existing model was trained on.

All rewrites are built-in ``regexp_replace`` calls folded into a single
expression, so the chain runs inside whole-stage code generation with no
Python in the data path.  Null stays null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions import rules

_NOT_ALNUM_BEFORE = r"(?<![A-Za-z0-9])"
_NOT_ALNUM_AFTER = r"(?![A-Za-z0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_quote(term: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def alternation(terms: Iterable[str]) -> str:
    """A quoted alternation, longest terms first so the longest match wins."""
    ordered = sorted(set(terms), key=lambda t: (-len(t), t))
    return "(?:" + "|".join(java_quote(t) for t in ordered) + ")"


def mask_mentions(c: Column | str) -> Column:
    """``@name`` not preceded by a word character becomes ``USERTAG``."""
    return F.regexp_replace(_col(c), r"(?<![A-Za-z0-9_])@[A-Za-z0-9_]+", "USERTAG")


def mask_urls(c: Column | str) -> Column:
    """``http://`` or ``https://`` and the non-space run after it becomes ``URLTAG``."""
    return F.regexp_replace(_col(c), r"https?://\S*", "URLTAG")


def _pre_mask(c: Column | str) -> Column:
    s = F.translate(_col(c), "\n", " ")
    s = F.replace(s, F.lit("&amp;"), F.lit(" and "))
    s = computed_once(s, lambda t: F.when(t.contains("@"), mask_mentions(t)).otherwise(t))
    return computed_once(s, lambda t: F.when(t.contains("http"), mask_urls(t)).otherwise(t))


def _expand_contractions(word: Column) -> Column:
    """A run of letters, digits and apostrophes with contractions and slang written out and without apostrophes."""
    slang = {w: repl for words, repl in rules.SLANG for w in words}
    plain = F.lower(word)
    in_order = word
    for contraction, repl in rules.WHOLE_WORD_CONTRACTIONS:
        in_order = F.regexp_replace(in_order, "(?i)" + _NOT_ALNUM_BEFORE + re.escape(contraction) + _NOT_ALNUM_AFTER, repl)
    for ending, repl in rules.CONTRACTION_ENDINGS:
        in_order = F.regexp_replace(in_order, "(?i)" + re.escape(ending) + _NOT_ALNUM_AFTER, repl)
    for words, repl in rules.SLANG:
        in_order = F.regexp_replace(in_order, "(?i)" + _NOT_ALNUM_BEFORE + alternation(words) + _NOT_ALNUM_AFTER, repl)
    whole = slang | {w: repl for w, repl in rules.WHOLE_WORD_CONTRACTIONS if "'" not in w}
    listed = F.when(plain.isin(list(whole)), F.create_map(*[F.lit(x) for pair in whole.items() for x in pair])[plain])
    return F.when(word.contains("'"), F.array_join(_runs(in_order, "[A-Za-z0-9]+"), " ")).otherwise(F.coalesce(listed, word))


def _runs(s: Column, pattern: str) -> Column:
    """All matches of ``pattern``.  Taking the words out of a text is several times faster than replacing what lies between them."""
    return F.regexp_extract_all(s, F.lit(pattern), F.lit(0))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _post_mask(s: Column) -> Column:
    s = F.translate(s, "#", "")
    for apostrophe in ["’"] + rules.MOJIBAKE_APOSTROPHES:
        s = F.replace(s, F.lit(apostrophe), F.lit("'"))
    # No rule for words looks beyond letters, digits and apostrophes, so each is tried on the few words that it can change.
    expanded = F.array_join(F.filter(F.transform(_runs(s, "[A-Za-z0-9']+"), _expand_contractions), lambda w: w != ""), " ")
    return F.lower(F.regexp_replace(expanded, r"([A-Za-z])\1{2,}", "$1$1"))


def clean_text(c: Column | str) -> Column:
    """Standard cleaning of post text (see module docstring)."""
    return _post_mask(_pre_mask(c))


def strip_symbols(c: Column | str, emoticons: list[str], emoji: list[str]) -> Column:
    """Delete listed emoticons as whole white-space tokens and listed emoji anywhere."""
    s = _col(c)
    if emoticons:
        s = F.regexp_replace(s, r"(?<=^|\s)" + alternation(emoticons) + r"(?=\s|$)", "")
    if emoji:
        s = F.regexp_replace(s, alternation(emoji), "")
    return s


def clean_text_without_symbols(c: Column | str, emoticons: list[str], emoji: list[str]) -> Column:
    """Standard cleaning with emoticons and emoji deleted right after link masking,
    so that ``:D`` does not leave a stray ``d`` once punctuation is stripped."""
    return _post_mask(strip_symbols(_pre_mask(c), emoticons, emoji))


def tokens(cleaned: Column | str) -> Column:
    """Tokens of cleaned text: split on single spaces.  Empty text gives ``[""]``."""
    return F.split(_col(cleaned), " ")


def remove_words(cleaned: Column | str, words: list[str]) -> Column:
    """Drop tokens that are in ``words``; keep order and repeats."""
    toks = tokens(cleaned)
    if not words:
        return F.array_join(F.filter(toks, lambda t: t != ""), " ")
    return F.array_join(F.filter(toks, lambda t: (t != "") & ~t.isin(words)), " ")


def clean_text_compat(c: Column | str) -> Column:
    """The original cleaning chain, quirks included, followed by its whole-value
    lookup, white-space collapse, trim and lower-casing."""
    s = _col(c)
    for pattern, repl in rules.COMPAT_REWRITES:
        s = F.regexp_replace(s, pattern, repl)
    s = F.when(s == " ", F.lit(rules.COMPAT_SPACE_VALUE)).otherwise(s)
    s = F.regexp_replace(s, r"\s+", " ")
    return F.lower(F.trim(s))


def full_text(status_prefix: str = "") -> Column:
    """Whole text of a status: the extended text when present, else the short text."""
    p = status_prefix + "." if status_prefix else ""
    return F.coalesce(F.col(p + "extended_tweet.full_text"), F.col(p + "text"))
