"""From raw documents to a training mix: the stages in order, each written and read again.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of the documents; the last adds how often the mix takes
each one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.decontaminate import cut_leaks
from postlens.llm.lines import drop_lines
from postlens.llm.mixing import mix_sources, rotating_weights
from postlens.llm.neardup import near_duplicates
from postlens.llm.quality import fit_quality, score_quality
from postlens.llm.tables import corpus_table
from postlens.workspace import job_dir

#: Documents that score less for quality are rejected.
LEAST_QUALITY = 0.7


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and its length column brought up to date with the text."""
    return changed.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`")
                            for c in docs.columns])


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly poor text."""
    scored = score_quality(docs.select(F.struct("*").alias("doc"), "text"),
                           fit_quality(docs, corpus_table(spark, sf_dir, "labels")), keep=["doc"])
    return scored.where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share only in the first of them, and
    drop documents of which nothing is left."""
    left = drop_lines(docs, keep_first=True)
    return _like(docs, left.where((F.col("n_dropped") == 0) | (F.trim("text") != "")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, one without an id only if none has one.

    Rows equal in id and text are one document, and different texts of one id are several."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = rows.select("__row", "doc_id").join(classes.distinct(), "__row").groupBy("component_id").agg(first).select("first.__row")
    return rows.dropDuplicates(["__row"]).join(kept, "__row", "left_semi").select(docs.columns)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents that are mostly benchmark text."""
    return _like(docs, cut_leaks(docs, corpus_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's share of the mix asks for, and leave out the rest."""
    return mix_sources(docs, rotating_weights(docs)).where(F.col("copies") > 0)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", reject_poor_text),
    ("line dedup", drop_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each run writes to a new folder under the shared checkpoint folder."""
    folder, docs = job_dir(spark, "corpus-pipeline"), corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
