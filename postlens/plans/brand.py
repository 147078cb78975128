"""Brand dashboards over enriched posts, computed from landed statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import brands, rules, text
from postlens.operators import brand_reports as br
from postlens.operators import sketches, topics
from postlens.operators.statuses import earliest_copy
from postlens.plans.posts import enrich_statuses, enriched_with_author, load_lexicon
from postlens.sources import sinks, tables
from postlens.workspace import job_dir


def brand_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.sentiment_hourly(enrich_statuses(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of ten topics each negative product post belongs to; the topics' most telling words are written beside it."""
    out = job_dir(spark, "complaint_topics")
    found = topics.complaints(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir))
    sinks.write_documents(found, out + "/complaints")
    sinks.write_documents(topics.sort_into_topics(sinks.read_written(spark, out + "/complaints")), out + "/posts")
    posts = sinks.read_written(spark, out + "/posts")
    sinks.write_documents(topics.telling_words(posts), out + "/words")
    return posts.select("post_id", "topic")


def brand_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.share_daily(enrich_statuses(spark, data_dir))


def top_terms_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.top_terms(enrich_statuses(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.trending(enrich_statuses(spark, data_dir))


def product_mentions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.product_mentions_daily(enrich_statuses(spark, data_dir))


def cross_brand_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.cross_brand_daily(enrich_statuses(spark, data_dir))


def emoji_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    symbols = {k: lex.of(k) for k in rules.SYMBOL_KINDS}
    return br.emoji_usage(enrich_statuses(spark, data_dir), symbols)


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.sentiment_shift_alerts(brand_sentiment_hourly(spark, data_dir))


def sentiment_alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.sentiment_alert_drivers(enrich_statuses(spark, data_dir))


def brand_sentiment_daily_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.sentiment_by_language(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir))


def brand_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.sentiment_gap(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir))


def quote_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.quote_reactions(tables.statuses(spark, data_dir), load_lexicon(spark, data_dir))


def posting_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.posting_rate_spikes(enrich_statuses(spark, data_dir))


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.author_sentiment_profile(enriched_with_author(spark, data_dir))


def approx_distinct_authors_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_authors_per_brand(enriched_with_author(spark, data_dir))


def heavy_hitter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_terms(enrich_statuses(spark, data_dir))


def stratified_sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.stratified_sample(enrich_statuses(spark, data_dir))


def tracked_phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts each tracked phrase brings in; all phrases listed, zeros included."""
    st = tables.statuses(spark, data_dir)
    en = (st.where(brands.is_english("lang"))
          .transform(lambda s: earliest_copy(s, {"ft": text.full_text()})))
    hits = (en.select(F.explode(brands.matched_phrases(F.col("ft"))).alias("phrase"))
            .groupBy("phrase").agg(F.count(F.lit(1)).alias("posts")))
    phrases = spark.createDataFrame([(p,) for p in rules.TRACKED_PHRASES], "phrase string")
    return (phrases.join(hits, "phrase", "left")
            .select("phrase", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))
