"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words.  Whole passes over the source come first;
the rest of the budget is filled by the documents whose hash lies below a
threshold.  The threshold is found without sorting: words are summed by
source and hash bucket, the bucket in which the running sum crosses the
budget is split into finer buckets, and so on until it holds one document.
A larger budget always takes everything that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.tables import corpus_table, without
from postlens.workspace import cut_lineage

#: Hashes have this many bits; each refinement splits a bucket into 2**LEVEL_BITS finer ones.
HASH_BITS, LEVEL_BITS = 60, 12

#: More sources than this are joined by a shuffle, in which Spark splits skewed ones.
BROADCAST_SOURCES = 100_000

WHITE_SPACE = r"\x20\x09-\x0D"


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than ASCII white space; null has none."""
    start = F.ltrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.coalesce(F.length(F.regexp_replace(start, f"[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+", "x")), F.lit(0)).cast("bigint")


def sized(docs: DataFrame) -> list[F.Column]:
    """Columns that the mix works on: a non-null name of the source, the size in
    words, and a hash that is equal only for rows equal in id and text."""
    return [F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("__source"),
            word_count(F.col("text")).alias("__size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("__hash")]


def per_source(table: DataFrame) -> DataFrame:
    """A table of one short row per source, broadcast if it is known to be small, so that a
    source with a third of all documents needn't pass through one task."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Budget of each source: ``share`` of all words, dealt out by weight; no source
    gets more than ``most_repeats`` times its words, and what it can't use goes to
    the others by weight.  ``weights`` has ``__source`` and ``weight``."""
    totals = sizes.groupBy("__source").agg(F.sum("__size").alias("source_size"))
    totals = cut_lineage(totals.join(weights, "__source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    cap = F.col("source_size") * F.lit(float(most_repeats))
    words, weight = totals.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, per_weight = share * float(words or 0), 0.0
    if weight:
        per_weight = budget / weight
        while True:
            full, full_weight = totals.where(F.col("weight") * per_weight > cap).agg(F.sum(cap), F.sum("weight")).first()
            left = weight - (full_weight or 0.0)
            level = (budget - (full or 0.0)) / left if left > 0 else per_weight
            if level <= per_weight:
                break
            per_weight = level
    return totals.select("__source", "source_size", F.least(cap, F.col("weight") * per_weight).alias("target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target its whole ``passes`` and the ``below`` that a
    document's hash must be less than to be taken once more."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    open_buckets = cut_lineage(
        targets.withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("low", F.lit(0).cast("bigint")))
    bits = HASH_BITS
    while bits > 0:
        bits -= LEVEL_BITS
        inside = (sizes.join(per_source(open_buckets.select("__source", "low")), "__source")
                  .withColumn("bucket", F.shiftright(F.col("__hash") - F.col("low"), bits))
                  .where((F.col("bucket") >= 0) & (F.col("bucket") < 2 ** LEVEL_BITS)))
        histogram = inside.groupBy("__source", "bucket").agg(F.sum("__size").alias("words"), F.count(F.lit(1)).alias("n"))
        running = F.sum("words").over(Window.partitionBy("__source").orderBy("bucket"))
        crossed = (histogram.withColumn("through", running).join(open_buckets.select("__source", "rest"), "__source")
                   .where(F.col("through") >= F.col("rest"))
                   .groupBy("__source").agg(F.min(F.struct("bucket", "through", "words", "n")).alias("b"))
                   .select("__source", "b.*"))
        open_buckets = cut_lineage(
            open_buckets.select("__source", "source_size", "target", "passes", "rest", "low").join(crossed, "__source", "left")
            .withColumn("low", F.col("low") + F.shiftleft(F.coalesce("bucket", F.lit(0)).cast("bigint"), bits))
            .withColumn("rest", F.col("rest") - F.coalesce(F.col("through") - F.col("words"), F.lit(0)))
            .drop("bucket", "through"))
        if (open_buckets.agg(F.max("n")).first()[0] or 0) <= 1:
            break
    # The last bucket is taken whole if that comes nearer to the target.
    below = F.col("low") + F.when(F.col("rest") * 2 > F.col("words"), F.lit(2 ** bits)).otherwise(F.lit(0))
    return open_buckets.select("__source", "source_size", "target", "passes", below.alias("below"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: int = 2,
                sizes: DataFrame | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the document) to ``docs``.

    ``weights`` has ``source`` and ``weight``; a source that it lacks is not taken.
    Null is a source like any other.  Rows equal in id and text are taken alike.
    Documents without words count nothing and are taken as their hash falls."""
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns], *sized(docs))
    sizes = cut_lineage(rows.select("__source", "__size", "__hash")) if sizes is None else sizes
    named = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("__source"),
                           F.col("weight").cast("double").alias("weight"))
    limits = hash_thresholds(sizes, source_targets(sizes, named, share, most_repeats))
    limits = limits.select("__source", *[F.col(c).alias(f"__{c}") for c in limits.columns[1:]])
    copies = F.col("__passes") + (F.col("__hash") < F.col("__below")).cast("bigint")
    return rows.join(per_source(limits), "__source").select(
        *[F.col(f"`{c}`") for c in without(docs, ["size", "source_size", "target", "copies"])],
        F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), copies.alias("copies"))


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights dealt out in turn to the sources by name, null last.  Only the list of
    sources, one short row each, is put in order."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return (docs.select("source").distinct()
            .select("source", F.element_at(F.array(*[F.lit(w) for w in weights]), turn + 1).alias("weight")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of half as many words again as there are."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs, rotating_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
