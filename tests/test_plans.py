"""What the costly steps of a job are planned to do."""

from __future__ import annotations

import pytest

from postlens.functions import text
from postlens.operators import topics
from postlens.plans import labels
from postlens.plans.posts import load_lexicon
from postlens.sources import tables
from postlens.workspace import cut_large


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]


def _complaints(spark, folder):
    return topics.complaints(tables.statuses(spark, folder), load_lexicon(spark, folder))


@pytest.mark.parametrize("job", [labels.lexicon_scorer_accuracy, _complaints])
def test_texts_are_cleaned_once(spark, small_dir, capsys, job):
    assert _plan(job(spark, small_dir), capsys).count("URLTAG") == 1


def test_large_tables_are_not_gathered_on_the_driver(spark, capsys):
    a, b = cut_large(spark.range(50)), cut_large(spark.range(70)).groupBy("id").count()
    a.join(b, "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cleaning_tries_rules_within_words_in_their_order(spark):
    # Made-up words in which one rule makes room for the next, or is kept from a match.
    cases = {"it'sn't WON'T've xwon't": "it is not will not have xwo not", "y\u2019all lolz's hrs2 hrs-2day": "you all lol is hrs2 hours today",
             "Thannnx 4gottten youve": "thannx 4gottten".replace("ttt", "tt") + " you have", "#so#oo '' @a's http://x's": "soo usertag is urltag", "\u00e9'm": "am", "": ""}
    rows = spark.createDataFrame([*cases.items(), (None, None)], "raw string, want string")
    assert [r for r in rows.select("raw", "want", text.clean_text("raw").alias("got")).collect() if r.got != r.want] == []
