"""The message log: decoding, rejects, keyed posts, delivery lag and offset gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import wire
from postlens.workspace import cut_lineage

TOPIC = "device_posts"


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their wire fields and reject reason; unparseable values give null fields."""
    return messages.select("topic", "partition", "offset", "timestamp", "value", F.inline(wire.decoded("value")))


def parse(messages: DataFrame) -> DataFrame:
    """Typed wire fields of every message; unparseable values give nulls."""
    return decoded(messages).drop("value", "reason")


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a post, with the first reason that applies."""
    return rejects_of(decoded(messages))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The rejects among messages that :func:`decoded` has parsed."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason",
                    wire.decode_value("value").alias("value_text")))


def accepted(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """Accepted messages as keyed raw posts with their log position.

    ``post_id`` is the JSON post_id when a non-empty string, else
    ``topic:partition:offset``."""
    return accepted_of(decoded(messages), topic)


def accepted_of(parsed: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """The accepted posts among messages that :func:`decoded` has parsed."""
    src = parsed.where(F.col("topic") == topic) if topic else parsed
    key = F.when(F.col("post_id") != "", F.col("post_id")).otherwise(
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")))
    return (src.where(F.col("reason").isNull())
            .select(key.alias("post_id"), "date", F.col("tweet").alias("raw_tweet"), "favourites_count",
                    "topic", "partition", "offset", "timestamp", F.col("post_id").alias("json_post_id")))


def latest_per_post(posts: DataFrame, newest: tuple[str, ...] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One raw post per post_id: the message with the greatest values of ``newest``, nulls lowest."""
    order = F.struct(*newest)
    return (posts.groupBy("post_id")
            .agg(F.max_by(F.struct("date", "raw_tweet", "favourites_count", "timestamp", "partition", "offset"),
                          order).alias("m"))
            .select("post_id", "m.date", "m.raw_tweet", "m.favourites_count", "m.timestamp", "m.partition",
                    "m.offset"))


def late(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Messages appended more than ``threshold_seconds`` after their date."""
    p = parse(messages)
    lag = (F.unix_micros("timestamp") - F.unix_micros("date")) / 1e6
    return (p.where(F.col("date").isNotNull())
            .select("topic", "partition", "offset", "post_id", "date", "timestamp", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") > threshold_seconds))


def lag_report(messages: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Hourly delivery lag per partition of the log."""
    p = parse(messages)
    lag = (F.unix_micros("timestamp") - F.unix_micros("date")) / 1e6
    return (p.select("partition", wire.utc_hour("timestamp").alias("hour"), lag.alias("lag"))
            .groupBy("partition", "hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("lag").alias("dated"),
                 F.avg("lag").alias("mean_lag"),
                 F.max("lag").alias("max_lag"),
                 F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late")))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Messages per topic, partition and UTC hour that repeat a post delivered before, however long ago.

    Every post has one first delivery in its topic, so the repeats of an hour are its messages with a
    post_id less the first deliveries that fall into it.  Both are counts by key: no step orders a topic's messages, and
    a post delivered any number of times is one row after the first aggregation."""
    hour = wire.utc_hour("timestamp")
    seen = cut_lineage(
        parse(messages).groupBy("topic", "partition", hour.alias("hour"), F.nullif("post_id", F.lit("")).alias("post_id"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min(F.struct("timestamp", "partition")).alias("first")))
    first = (seen.where(F.col("post_id").isNotNull()).groupBy("topic", "post_id").agg(F.min("first").alias("first"))
             .groupBy("topic", F.col("first.partition").alias("partition"), wire.utc_hour("first.timestamp").alias("hour"))
             .agg(F.count(F.lit(1)).alias("firsts")))
    hours = seen.groupBy("topic", "partition", "hour").agg(
        F.sum("messages").alias("messages"), F.coalesce(F.sum(F.when(F.col("post_id").isNotNull(), F.col("messages"))), F.lit(0)).alias("keyed"))
    return (hours.join(first, ["topic", "partition", "hour"], "left")
            .select("topic", "partition", "hour", "messages", "keyed", (F.col("keyed") - F.coalesce("firsts", F.lit(0))).alias("redelivered")))


def offset_gaps(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's range.

    A topic partition can hold billions of offsets, so the scan is split into
    fixed offset blocks: gaps inside a block come from a window over that
    block only, and gaps across blocks from a window over one summary row per
    non-empty block."""
    offs = messages.select("topic", "partition", "offset").distinct() \
        .withColumn("blk", F.floor(F.col("offset") / block))
    w = Window.partitionBy("topic", "partition", "blk").orderBy("offset")
    inner = (offs.withColumn("prev", F.lag("offset").over(w))
             .where(F.col("prev").isNotNull() & (F.col("offset") - F.col("prev") > 1))
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                     (F.col("offset") - 1).alias("gap_end")))
    blocks = offs.groupBy("topic", "partition", "blk").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("blk")
    across = (blocks.withColumn("prev_hi", F.lag("hi").over(wb))
              .where(F.col("prev_hi").isNotNull() & (F.col("lo") - F.col("prev_hi") > 1))
              .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"),
                      (F.col("lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition", "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))
