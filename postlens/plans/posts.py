"""Jobs over landed statuses that work row by row: flattening, filters, cleaning,
brands, terms and the lexicon scorer, plus the enriched-post slice.

Each job takes a session and a data folder and returns a DataFrame; none of
them shuffles except where a job is defined over distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import brands, terms, text
from postlens.operators import enrich as enr
from postlens.operators import statuses as st
from postlens.sources import sinks, tables
from postlens.sources.wordlists import Lexicon
from postlens.workspace import job_dir


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(tables.lexicon(spark, data_dir))


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested statuses as flat typed rows."""
    return st.flatten(tables.statuses(spark, data_dir))


def retweet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.retweet_text(tables.statuses(spark, data_dir))


def quoted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.quoted_text(tables.statuses(spark, data_dir))


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.language_filter(tables.statuses(spark, data_dir)).select("id", "lang")


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.track_filter(tables.statuses(spark, data_dir)).select("id", text.full_text().alias("full_text"))


def quarantine_bad_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write statuses the producer cannot use (no text, no language tag), with
    the reason, to a quarantine table and return what the table holds."""
    out = job_dir(spark, "quarantine_bad_statuses")
    sinks.write_documents(st.quarantine_reason(tables.statuses(spark, data_dir)), out)
    return sinks.read_written(spark, out)


def dedup_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.dedup_latest_counter(tables.statuses(spark, data_dir))


def classify_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.statuses(spark, data_dir).select("id", brands.classify_brand(text.full_text()).alias("brand"))


def classify_brand_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.statuses(spark, data_dir).select(
        "id", brands.classify_brand_compat(text.full_text()).alias("brand"))


def compare_brand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses whose brand differs between the substring rule and the word-start rule."""
    ft = text.full_text()
    df = tables.statuses(spark, data_dir).select(
        "id",
        brands.classify_brand_compat(ft).alias("compat_brand"),
        brands.classify_brand(ft).alias("standard_brand"),
        ft.alias("full_text"),
    )
    return df.where(F.col("compat_brand") != F.col("standard_brand"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.statuses(spark, data_dir).select("id", text.clean_text(text.full_text()).alias("tweet"))


def clean_text_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.statuses(spark, data_dir).select("id", text.clean_text_compat(text.full_text()).alias("tweet"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    cleaned = tables.statuses(spark, data_dir).select("id", text.clean_text(text.full_text()).alias("c"))
    return cleaned.select("id", text.remove_words(F.col("c"), lex.of("stopword")).alias("tweet"))


def remove_emoticons(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return tables.statuses(spark, data_dir).select(
        "id",
        text.clean_text_without_symbols(text.full_text(), lex.of("emoticon_pos", "emoticon_neg"),
                                        lex.of("emoji_pos", "emoji_neg")).alias("tweet"))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.statuses(spark, data_dir).select("id", text.clean_text(text.full_text()).alias("c"))


def extract_adjectives(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return _cleaned(spark, data_dir).select("id", terms.adjectives(F.col("c"), lex.of("adjective")).alias("adjectives"))


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select("id", terms.products(F.col("c")).alias("products"))


def wordcloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return _cleaned(spark, data_dir).select("id", enr.wordcloud_of(F.col("c"), lex).alias("Wordcloud"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return enr.lexicon_sentiment(tables.statuses(spark, data_dir), text.full_text(), lex, ["id"])


def enrich_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brand each English product post is about and how its author feels."""
    return enr.enrich_statuses(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir))


def enriched_with_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return enr.enrich_statuses(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir), with_author=True)


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

LANGUAGE_FILTER_SQL = """
SELECT id, lang FROM statuses WHERE lower(trim(lang)) = 'en'
"""

# Java's Unicode white space: ASCII controls and space, U+0085, and the Z categories.
QUARANTINE_BAD_STATUSES_SQL = r"""
WITH checked AS (
    SELECT id, created_at,
           CASE WHEN coalesce(extended_tweet.full_text, text) IS NULL
                  OR regexp_matches(coalesce(extended_tweet.full_text, text), '^[\s\x{0B}\x{85}\pZ]*$')
                THEN 'no_text'
                WHEN lang IS NULL OR trim(lang) = '' THEN 'no_lang' END AS reason
    FROM statuses
)
SELECT id, created_at, reason FROM checked WHERE reason IS NOT NULL
"""

RETWEET_TEXT_SQL = """
SELECT id, retweeted_status IS NOT NULL AS is_retweet, retweeted_status.id AS retweeted_id,
       coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text, '') AS retweet
FROM statuses
"""

QUOTED_TEXT_SQL = """
SELECT id, quoted_status IS NOT NULL AS is_quote, quoted_status.id AS quoted_id,
       coalesce(quoted_status.extended_tweet.full_text, quoted_status.text, '') AS quoted_tweet
FROM statuses
"""

FLATTEN_STATUSES_SQL = """
SELECT id, created_at, lang, coalesce(extended_tweet.full_text, text) AS full_text,
       "user".id AS user_id, "user".screen_name AS screen_name,
       "user".favourites_count AS favourites_count,
       retweeted_status IS NOT NULL AS is_retweet, quoted_status IS NOT NULL AS is_quote
FROM statuses
"""

# Statuses whose full text holds every word of a tracked phrase; words are runs of
# ASCII letters and digits, compared ignoring case.
TRACK_FILTER_SQL = r"""
WITH flat AS (
    SELECT id, coalesce(extended_tweet.full_text, text) AS full_text
    FROM statuses
), tokens AS (
    SELECT id, full_text,
           list_transform(regexp_extract_all(full_text, '[A-Za-z0-9]+'), lambda t: lower(t)) AS words
    FROM flat
)
SELECT id, full_text
FROM tokens
WHERE full_text IS NOT NULL
  AND len(list_filter(
        -- The tracked product phrases; a post matches when it holds every word of one.
        ['iphone 11 pro max', 'iphone', 'airpods pro', 'iphone xs', 'iphone 6', 'iphone se 2020',
         'macbook pro', 'iphone xs max', 'samsung', 'samsung a50', 'samsung s20', 'samsung a51',
         'samsung a10', 'samsung s10', 'samsung a20'],
        lambda p: list_has_all(words, string_split(p, ' ')))) > 0
"""
