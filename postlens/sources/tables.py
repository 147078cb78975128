"""Reading landed tables with their declared schemas.

A data folder holds one Parquet file or directory per table, named
``<table>.parquet``.  Reading with the declared schema skips inference and
lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_store")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_labels")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def wordpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wordpieces")


def gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gold_labels")


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_model")
