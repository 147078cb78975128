"""Row-level transforms of landed statuses: flattening, nested texts, filters,
quarantine and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import brands
from postlens.functions.text import full_text


def flatten(statuses: DataFrame) -> DataFrame:
    """One typed row per status: full text, author, counter and repost flags."""
    return statuses.select(
        "id", "created_at", "lang",
        full_text().alias("full_text"),
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.favourites_count").alias("favourites_count"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        F.col("quoted_status").isNotNull().alias("is_quote"),
    )


def _nested(statuses: DataFrame, field: str, flag: str, id_col: str, text_col: str) -> DataFrame:
    nested = F.col(field)
    return statuses.select(
        "id",
        nested.isNotNull().alias(flag),
        nested["id"].alias(id_col),
        F.coalesce(nested["extended_tweet"]["full_text"], nested["text"], F.lit("")).alias(text_col),
    )


def retweet_text(statuses: DataFrame) -> DataFrame:
    """Repost flag and the reposted post's whole text ('' when none)."""
    return _nested(statuses, "retweeted_status", "is_retweet", "retweeted_id", "retweet")


def quoted_text(statuses: DataFrame) -> DataFrame:
    """Quote flag and the quoted post's whole text ('' when none)."""
    return _nested(statuses, "quoted_status", "is_quote", "quoted_id", "quoted_tweet")


def language_filter(statuses: DataFrame) -> DataFrame:
    """Statuses tagged English (trimmed, ignoring case)."""
    return statuses.where(brands.is_english("lang"))


def track_filter(statuses: DataFrame) -> DataFrame:
    """Statuses whose full text holds all words of a tracked phrase."""
    return statuses.where(brands.matches_tracked_phrase(full_text()))


def in_scope(statuses: DataFrame) -> DataFrame:
    """English statuses about a tracked product: what the producer forwards."""
    return statuses.where(brands.is_english("lang") & brands.matches_tracked_phrase(full_text()))


def quarantine_reason(statuses: DataFrame) -> DataFrame:
    """Statuses the producer cannot use at all, with the first reason that applies."""
    text = full_text()
    reason = (F.when(text.isNull() | text.rlike(r"(?U)^\s*$"), F.lit("no_text"))
              .when(F.col("lang").isNull() | (F.trim(F.col("lang")) == ""), F.lit("no_lang")))
    return statuses.select("id", "created_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def dedup_latest_counter(statuses: DataFrame) -> DataFrame:
    """One row per id: the delivery with the largest author counter (nulls lowest).

    The winner is picked by one ``max`` aggregation keyed on id, which Spark
    computes partially before the shuffle.  Copies tied on the counter are
    ordered by the whole row, so a rerun (a retried task included) picks the
    same copy.  Ids are post ids, so no key is hot."""
    cols = statuses.columns
    order = F.struct(F.col("user.favourites_count").alias("k"), F.struct(*cols).alias("r"))
    return (statuses.groupBy("id")
            .agg(F.max(order).alias("w"))
            .select("w.r.*"))


def earliest_copy(statuses: DataFrame, fields: dict[str, F.Column],
                  over_copies: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per id: ``id`` and the named ``fields`` taken from its earliest copy.

    Copies of an id usually agree, but a re-used or corrupted id can carry a
    different post; taking every field from the copy with the smallest
    ``created_at`` (then author id, then a copy with text, then the text)
    keeps the fields of one copy together and the answer the same on every
    run.  ``over_copies`` are named
    aggregations over all copies of the id (for example the largest counter).
    ``min_by`` aggregates partially, so repeated deliveries collapse map-side
    before the shuffle."""
    order = F.struct(F.col("created_at"), F.col("user.id"), full_text().isNull(), full_text())
    picked = F.struct(*[c.alias(name) for name, c in fields.items()])
    extra = over_copies or {}
    return (statuses.groupBy("id")
            .agg(F.min_by(picked, order).alias("_copy"), *[c.alias(n) for n, c in extra.items()])
            .select("id", *[F.col("_copy")[n].alias(n) for n in fields], *extra))


def first_posts(statuses: DataFrame, *last: F.Column) -> DataFrame:
    """One row per id with ``created_at``, ``words`` (full text), ``user_id`` and ``lang``: those of the earliest copy.
    The smallest text decides between equal times, and then the smallest of ``last``, nulls last."""
    order = F.struct("created_at", full_text().isNull(), full_text(), *[part for c in last for part in (c.isNull(), c)])
    copy = F.struct("created_at", full_text().alias("words"), F.col("user.id").alias("user_id"), "lang")
    return statuses.groupBy("id").agg(F.min_by(copy, order).alias("copy")).select("id", "copy.*")
