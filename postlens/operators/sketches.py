"""Approximate and sampled views for dashboards and review queues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import wire


def distinct_authors_per_brand(enriched_with_author: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact posts and HyperLogLog++ distinct authors per brand and UTC day.
    The sketch is a fixed-size partial aggregate, so the shuffle carries one
    small register array per brand, day and task instead of every author id."""
    return (enriched_with_author
            .groupBy(F.col("classify").alias("brand"), wire.utc_day("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("authors")))


def heavy_hitter_terms(enriched: DataFrame, support: float = 0.01) -> DataFrame:
    """Word-cloud terms held by at least ``support`` of the posts, with counts.

    Terms come from a bounded vocabulary (lexicon adjectives and product terms),
    so an exact count with map-side partial aggregation costs one small row per
    term and task, and the counts reported are exact.  Each post also adds one
    row under a null term, so the same single pass yields the post total."""
    terms = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("Wordcloud"))
    counts = (enriched.select(F.explode(terms).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("posts_estimate"))).persist()
    total = counts.where(F.col("term").isNull()).select("posts_estimate").first()
    n = total[0] if total else 0
    return (counts.where(F.col("term").isNotNull() & (F.col("posts_estimate") >= F.lit(support * n)))
            .select("term", "posts_estimate"))


def stratified_sample(enriched: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Independent draws with probability ``fraction`` per post, reproducible for a
    seed whatever the partitioning: the draw is a hash of (seed, post_id)."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("post_id")), F.lit(scale))
    return (enriched.where(u < F.lit(int(fraction * scale)))
            .select("post_id", F.col("classify").alias("brand")))
