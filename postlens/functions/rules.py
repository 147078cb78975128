"""Dictionaries and rule lists that define what the pipeline computes.

Everything here is data: the expressions in ``postlens.functions.text`` fold
these lists into nested column expressions, so changing a rule never means
changing code.
"""

from __future__ import annotations

# The 15 product phrases the feed subscribes to, in subscription order.
TRACKED_PHRASES = [
    "iphone 11 pro max",
    "iphone",
    "airpods pro",
    "iphone xs",
    "iphone 6",
    "iphone se 2020",
    "macbook pro",
    "iphone xs max",
    "samsung",
    "samsung a50",
    "samsung s20",
    "samsung a51",
    "samsung a10",
    "samsung s10",
    "samsung a20",
]

# Product terms for word clouds: the tracked phrases plus two bare product names.
PRODUCT_TERMS = TRACKED_PHRASES + ["airpods", "ipod"]

# Brand keywords of the standard rule: a keyword must start a word.
APPLE_KEYWORDS = ["iphone", "macbook", "airpods", "apple", "ipod"]
SAMSUNG_KEYWORDS = ["samsung"]

# Brand keywords of the compatibility rule: plain substrings of the lower-cased text.
COMPAT_APPLE_SUBSTRINGS = ["iphone", "macbook pro", "airpods", "macbook", "apple", "ipod"]

# Tokens that cleaning introduces as masks; never word-cloud terms.
MASK_TOKENS = ["usertag", "urltag"]

# Mis-decoded apostrophes seen in landed text: U+0089 U+00DB U+00AA and "å«".
MOJIBAKE_APOSTROPHES = ["\u0089Ûª", "å«"]

# Standard profile: whole-word contractions, matched ignoring case.
WHOLE_WORD_CONTRACTIONS = [
    ("won't", "will not"),
    ("can't", "can not"),
    ("ain't", "am not"),
    ("y'all", "you all"),
    ("youve", "you have"),
]

# Standard profile: contraction endings, matched ignoring case at a word end.
CONTRACTION_ENDINGS = [
    ("n't", " not"),
    ("'re", " are"),
    ("'s", " is"),
    ("'d", " would"),
    ("'ll", " will"),
    ("'t", " not"),
    ("'ve", " have"),
    ("'m", " am"),
]

# Standard profile: slang, whole words ignoring case.  Alternatives that share
# a replacement are listed together.
SLANG = [
    (["some1"], "someone"),
    (["yrs"], "years"),
    (["hrs"], "hours"),
    (["2morow", "2moro"], "tomorrow"),
    (["2day"], "today"),
    (["lmao", "lolz", "rofl"], "lol"),
    (["4gotten", "4got"], "forget"),
    (["thanx", "thnx"], "thanks"),
]

# Compatibility profile: the original rewrite chain, in execution order, as
# (Java regular expression, Java replacement string) pairs.  It keeps every
# quirk: over-matching masks, case-sensitive contractions, slang without word
# boundaries, and a repeat rule whose replacement writes the literal "11".
_Q = "\u0089Ûª"
COMPAT_REWRITES = [
    ("\n", " "),
    ("&amp;", " and "),
    (r"@.*?( |$)", "USERTAG "),
    (r"http[s]{0,1}.*?( |$)", "URLTAG "),
    (r"#", ""),
    (r"won't", "will not"),
    (r"won't", "will not"),
    (r"can\'t", "can not"),
    (r"n\'t", " not"),
    (r"n’t", " not"),
    (r"\'re", " are"),
    (r"\'s", " is"),
    (r"’s", " is"),
    (r"\'d", " would"),
    (r"\'ll", " will"),
    (r"\'t", " not"),
    (r"\'ve", " have"),
    (r"\'m", " am"),
    ("don" + _Q + "t", "do not"),
    ("I" + _Q + "m", "I am"),
    ("you" + _Q + "ve", "you have"),
    ("it" + _Q + "s", "it is"),
    ("doesn" + _Q + "t", "does not"),
    ("It" + _Q + "s", "It is"),
    ("Here" + _Q + "s", "Here is"),
    ("I" + _Q + "ve", "I have"),
    (r"y'all", "you all"),
    ("can" + _Q + "t", "cannot"),
    ("wouldn" + _Q + "t", "would not"),
    (r"Y'all", "You all"),
    ("that" + _Q + "s", "that is"),
    ("You" + _Q + "re", "You are"),
    (r"where's", "where is"),
    ("Don" + _Q + "t", "Do not"),
    ("Can" + _Q + "t", "Cannot"),
    ("you" + _Q + "ll", "you will"),
    ("I" + _Q + "d", "I would"),
    (r"Ain't", "am not"),
    (r"youve", "you have"),
    ("donå«t", "do not"),
    (r"some1", "someone"),
    (r"yrs", "years"),
    (r"hrs", "hours"),
    (r"2morow|2moro", "tomorrow"),
    (r"2day", "today"),
    (r"lmao|lolz|rofl", "lol"),
    (r"4got|4gotten", "forget"),
    (r"thanx|thnx", "thanks"),
    # Runs of three or more: the replacement "\1\1" is an escaped literal in Java.
    (r"(.)\1{2,}", r"\1\1"),
    # Typography: curly double quotes, em dash, en dash, ellipsis.
    ("“", " "),
    ("”", " "),
    ("—", " "),
    ("–", " "),
    ("…", " "),
    # Anything but ASCII letters, digits and white space.
    (r"[^\sa-zA-Z0-9]", " "),
]

# Compatibility profile: the whole-value lookup that follows the chain maps a
# value of exactly one space to this emoji (U+1F612).
COMPAT_SPACE_VALUE = "\U0001f612"

# Lexicon kinds.
WORD_KINDS = ["positive", "negative", "adjective", "stopword"]
SYMBOL_KINDS = ["emoticon_pos", "emoticon_neg", "emoji_pos", "emoji_neg"]
