"""The document store: the stored text shape, reload, duplicates, reconciliation
with the log, re-cleaning and upserts by post_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import brands, text, wire
from postlens.operators.enrich import lexicon_sentiment
from postlens.sources.schemas import STORED_COLUMNS
from postlens.sources.wordlists import Lexicon

DOC_FIELDS = ["post_id", "date", "raw_tweet", "tweet", "classify", "predict", "label", "favourites_count"]


def as_stored(enriched: DataFrame) -> DataFrame:
    """Enriched posts in the stored shape: seven text fields keyed by post_id."""
    return enriched.select(
        F.col("post_id").cast("string").alias("post_id"),
        wire.utc_string("date").alias("date"),
        "raw_tweet", "tweet", "classify",
        F.col("predict").cast("string").alias("predict"),
        "label",
        F.col("favourites_count").cast("string").alias("favourites_count"),
    ).select(*STORED_COLUMNS)


def copies(store: DataFrame) -> DataFrame:
    """Groups of documents equal in every field but _id (nulls equal)."""
    return (store.groupBy(*DOC_FIELDS)
            .agg(F.min("_id").alias("kept_id"), F.count(F.lit(1)).alias("copies")))


def duplicates(store: DataFrame) -> DataFrame:
    return copies(store).where(F.col("copies") >= 2).select("kept_id", "post_id", "copies")


def reload(store: DataFrame) -> DataFrame:
    """Stored documents as typed rows, one per group of copies."""
    kept = copies(store)
    return kept.select(
        F.col("kept_id").alias("_id"), "post_id",
        wire.parse_wire_date("date", allow_offset=False).alias("date"),
        "raw_tweet", "tweet", "classify",
        wire.decimal_to_double("predict").alias("predict"),
        "label",
        wire.digits_to_long("favourites_count").alias("favourites_count"),
    )


def reconcile(log_posts: DataFrame, store: DataFrame) -> DataFrame:
    """Which post ids reached the store, which are missing, which are stored twice."""
    log_ids = (log_posts.where(F.col("json_post_id").isNotNull() & (F.col("json_post_id") != ""))
               .groupBy(F.col("json_post_id").alias("post_id")).agg(F.count(F.lit(1)).alias("log_messages")))
    store_ids = (store.where(F.col("post_id").isNotNull())
                 .groupBy("post_id").agg(F.count(F.lit(1)).alias("store_docs")))
    j = log_ids.join(store_ids, "post_id", "full_outer")
    return j.select("post_id",
                    F.col("log_messages").isNotNull().alias("in_log"),
                    F.col("store_docs").isNotNull().alias("in_store"),
                    F.coalesce("store_docs", F.lit(0)).cast("bigint").alias("store_docs"),
                    F.coalesce("log_messages", F.lit(0)).cast("bigint").alias("log_messages"))


def reclean(store: DataFrame, lex: Lexicon) -> DataFrame:
    """Stored documents re-derived from raw text with the current rules."""
    base = store.select("_id", "post_id", "raw_tweet",
                        text.clean_text("raw_tweet").alias("tweet"),
                        brands.classify_brand("raw_tweet").alias("classify"))
    scored = lexicon_sentiment(base, F.col("raw_tweet"), lex, ["_id", "post_id", "tweet", "classify"])
    return scored.select("_id", "post_id", "tweet", "classify", "predict", "label", "nor_predict")


def fresh_id(post_id: F.Column) -> F.Column:
    """Deterministic 24-hex-digit document id for a new post, so reruns agree."""
    return F.substring(F.sha2(F.concat(F.lit("postlens-doc:"), post_id), 256), 1, 24)


def upsert(store: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Merge new stored-shape documents into the store by post_id.

    Documents with a null post_id, or a post_id no new document carries, stay
    unchanged, repeats included.  Each new post_id gets exactly one document
    under the smallest stored _id with that post_id, or a fresh id.  The merge
    is two shuffles on post_id (an anti join and an aggregation) and is
    idempotent: merging the same documents again changes nothing."""
    new_keys = new_docs.select("post_id").distinct()
    # A null post_id never matches, so keyless documents survive the anti join.
    kept = store.join(new_keys, "post_id", "left_anti").select("_id", *DOC_FIELDS)
    old_ids = (store.where(F.col("post_id").isNotNull())
               .groupBy("post_id").agg(F.min("_id").alias("old_id")))
    replaced = (new_docs.join(old_ids, "post_id", "left")
                .select(F.coalesce("old_id", fresh_id(F.col("post_id"))).alias("_id"), *DOC_FIELDS))
    return kept.unionByName(replaced)
