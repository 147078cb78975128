"""Text cleaning, word removal and brand rules on small made-up posts.

The posts below are invented for the test; they cover masks, contractions,
repeated letters, typography, emoji and the null and empty cases.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from postlens.functions import brands, terms, text

POSTS = [
    "@bob I loooove my new iPhone!!! https://t.co/abc #Apple",
    "Can't wait &amp; won't stop",
    "It's   great\nreally",
    "That’s the one",
    "Sooo good 1000000 times",
    "",
    "   ",
    "😀🔥",
    "email a@b.com and http://x.y/z?q=1",
    None,
]

EXPECTED = [
    "usertag i loove my new iphone urltag apple",
    "can not wait and will not stop",
    "it is great really",
    "that is the one",
    "soo good 1000000 times",
    "",
    "",
    "",
    "email a b com and urltag",
    None,
]


def _clean(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(text.clean_text("t")).collect()]


def test_clean_text_examples(spark):
    assert _clean(spark, POSTS) == EXPECTED


def test_clean_text_output_alphabet(spark):
    for out in _clean(spark, POSTS):
        if out is not None:
            assert re.fullmatch(r"[a-z0-9 ]*", out)
            assert "  " not in out and out == out.strip()


def test_apostrophes_at_any_place_in_a_word(spark):
    assert _clean(spark, ["I'm 'fine' ''' \t rock'n'roll's some1's", "é'sé😀don't've", "'"]) == [
        "i am fine rock n roll is someone is", "is do not have", ""]


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("the cat and the hat the",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(text.remove_words("c", ["the", "and"])).collect()]
    assert got == ["cat hat", "", None]


def test_brand_rule_needs_word_start(spark):
    df = spark.createDataFrame(
        [(0, "my iphone is fine"), (1, "pineapple juice"), (2, "samsung vs macbook"),
         (3, "new samsung s20"), (4, "nothing here"), (5, ""), (6, None)],
        "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(brands.classify_brand("c")).collect()]
    assert got == ["apple", "other", "apple", "samsung", "other", "other", "other"]


def test_compat_brand_rule_uses_substrings(spark):
    df = spark.createDataFrame([(0, "pineapple juice"), (1, "galaxy"), (2, None)], "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(brands.classify_brand_compat("c")).collect()]
    assert got == ["apple", "samsung", "samsung"]


def test_tracked_phrases_match_whole_words(spark):
    df = spark.createDataFrame([(0, "new iphone xs max today"), (1, "samsungs everywhere"), (2, "iphones")],
                               "i int, c string")
    got = [r[0] for r in df.orderBy("i").select(brands.matches_tracked_phrase("c")).collect()]
    assert got == [True, False, False]


# Mis-decoded apostrophe, as it arrives.
BAD = "\u0089Ûª"

COMPAT = {
    # Runs of three or more become the digits 11, also of digits and spaces.
    "loveeeee 1000": "lov11 111", "a   b": "a11b",
    # Case matters, and endings are expanded before some whole words are looked at.
    "Can't stop": "ca not stop", "won't can't don't": "will not can not do not", "won’t": "wo not", "Ain't": "ai not",
    "it's where's that’s": "it is where is that is", "we're I'd you'll they've I'm": "we are i would you will they have i am",
    f"don{BAD}t can{BAD}t": "do not cannot", "y'all youve": "you all you have",
    # Slang is replaced inside words, and the shorter form first.
    "4gotten some1 2moro yrs": "forgetten someone tomorrow years", "lmao thanx 2day": "lol thanks today",
    # Masks take everything up to the next space.
    "mail a@example.com now": "mail ausertag now", "httpd, is up": "urltag is up", "see https://t.co/x": "see urltag",
    "R&amp;D\n#iPhone “so” good…": "r and d iphone so good",
    # A text of one space is looked up as a whole.
    " ": "\U0001F612", "!": "\U0001F612", "": "", None: None,
}


def test_original_cleaning_is_reproduced(spark):
    df = spark.createDataFrame(list(enumerate(COMPAT)), "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(text.clean_text_compat("t")).collect()] == list(COMPAT.values())


def test_emoticons_go_as_whole_tokens_and_emoji_anywhere(spark):
    posts = {"so good :D": "so good", ":D:D x:D": "d d x d", "http://a.b/:/ :/": "urltag", "great\U0001F600phone": "greatphone", "<3 :) <3": "", None: None}
    df = spark.createDataFrame(list(enumerate(posts)), "i int, t string")
    cleaned = text.clean_text_without_symbols("t", [":D", ":)", ":/", "<3"], ["\U0001F600"])
    assert [r[0] for r in df.orderBy("i").select(cleaned).collect()] == list(posts.values())


def test_wordcloud_joins_adjectives_and_products(spark):
    df = spark.createDataFrame([(0, "great new samsung s20 great usertag"), (1, "tripod"), (2, ""), (3, None)], "i int, c string")
    found = terms.wordcloud(terms.adjectives("c", ["new", "great", "usertag", "s20"]), terms.products("c"))
    assert [r[0] for r in df.orderBy("i").select(found).collect()] == [["great", "new", "s20", "samsung", "samsung s20"], [], [], None]
