"""Writers for the message log, reports and quarantine tables.

Deployed, the message log is a Kafka topic; offline, it is a Parquet folder
with the same columns.  The writers only choose the format and options; the
rows come from the same transforms in every case.  Documents have a keyed
store of their own in ``postlens.sources.documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import wire


def wire_records(posts: DataFrame) -> DataFrame:
    """Message-log rows of producer records: unkeyed ASCII JSON values with
    ``post_id``, ``date``, ``tweet`` and ``favourites_count``."""
    value = wire.json_record(post_id=F.col("post_id"), date=F.col("date"), tweet=F.col("tweet"),
                             favourites_count=F.col("favourites_count"))
    return posts.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def write_message_log(records: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                      topic: str | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``key``/``value`` records.  ``fmt='kafka'`` needs ``topic`` and the
    ``kafka.bootstrap.servers`` option; otherwise ``path`` is a folder."""
    w = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        w.option("topic", topic).save()
    else:
        w.mode(mode).save(path)


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Write rows to a folder of files, in place of what a run before left there."""
    docs.write.format(fmt).options(**(options or {})).mode(mode).save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
