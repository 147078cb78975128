"""Erasing accounts: which posts go, and which rows of every table go with them.

Copies of a post in the message log and the document store may have lost its
id.  They are then recognised by date and text, so each such row gets one key,
made of the id or else of date and text, and one join finds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text, wire
from postlens.workspace import cut_lineage

#: Column that holds the erased post a row belongs to; null for rows that stay.
ERASED = "__erased"


def erased_posts(statuses: DataFrame, users: list[int]) -> DataFrame:
    """``id`` of every post by ``users``, and of every repost of one at any depth."""
    reposts = statuses.select("id", F.col("retweeted_status.id").alias("original")).where("id IS NOT NULL AND original IS NOT NULL")
    new = found = cut_lineage(statuses.where(F.col("user.id").isin(users) & F.col("id").isNotNull()).select("id").distinct())
    while not new.isEmpty():
        new = cut_lineage(reposts.join(new.select(F.col("id").alias("original")), "original", "left_semi").select("id").distinct()
                          .join(found, "id", "left_anti"))
        found = cut_lineage(found.unionByName(new))
    return found


def mark(rows: DataFrame, erased: DataFrame, post_id: F.Column) -> DataFrame:
    """``rows`` with the erased post that ``post_id`` names."""
    return rows.withColumn("__post", post_id).join(erased.select(F.col("id").alias(ERASED)), F.col("__post") == F.col(ERASED), "left").drop("__post")


def _text_key(date: F.Column, words: F.Column) -> F.Column:
    return F.md5(F.concat(F.unix_seconds(date).cast("string"), F.lit(" "), words))


def copy_keys(statuses: DataFrame, erased: DataFrame) -> DataFrame:
    """``key`` and post of everything by which a copy of an erased post is known: its id, and date and text of each of its
    rows.  Posts with equal date and text are known by the smallest id."""
    rows = statuses.join(erased, "id", "left_semi").select("id", _text_key(F.col("created_at"), text.full_text()).alias("key"))
    return (erased.select("id", F.col("id").cast("string").alias("key")).unionByName(rows).where(F.col("key").isNotNull())
            .groupBy("key").agg(F.min("id").alias(ERASED)))


def mark_copies(rows: DataFrame, keys: DataFrame, post_id: F.Column, date: F.Column, words: F.Column) -> DataFrame:
    """``rows`` with the erased post that each is a copy of, by ``post_id`` or, without one, by ``date`` and ``words``."""
    # A post_id is text of any kind, and only one made of digits can name a post.
    key = F.when(F.coalesce(post_id, F.lit("")) == "", _text_key(date, words)).when(post_id.rlike(r"^-?[0-9]{1,19}\z"), post_id)
    return rows.withColumn("__key", key).join(keys.withColumnRenamed("key", "__key"), "__key", "left").drop("__key")


def erase(tables: dict[str, DataFrame], users: list[int]) -> dict[str, DataFrame]:
    """Every table with the column :data:`ERASED` added.

    ``tables`` holds statuses, messages, post_store and any tables keyed by ``post_id``.  One more result,
    ``quoted_status``, holds the statuses that stay; there the column names the erased post that a status quotes."""
    statuses = tables["statuses"]
    erased = erased_posts(statuses, users)
    keys = cut_lineage(copy_keys(statuses, erased))
    marked = {name: mark(rows, erased, F.col("post_id")) for name, rows in tables.items() if name not in ("statuses", "messages", "post_store")}
    marked["statuses"] = mark(statuses, erased, F.col("id"))
    # Statuses without a quote look for their own id, which is not an erased one, so that they do not share one null key.
    staying = marked["statuses"].where(F.col(ERASED).isNull()).drop(ERASED)
    marked["quoted_status"] = mark(staying, erased, F.coalesce("quoted_status.id", "id"))
    log = tables["messages"].select("*", F.inline(F.transform(wire.decoded("value"), lambda m: F.struct(
        m["post_id"].alias("__id"), m["date"].alias("__date"), m["tweet"].alias("__words")))))
    marked["messages"] = mark_copies(log, keys, F.col("__id"), F.col("__date"), F.col("__words")).drop("__id", "__date", "__words")
    marked["post_store"] = mark_copies(tables["post_store"], keys, F.col("post_id"), wire.parse_wire_date("date", allow_offset=False), F.col("raw_tweet"))
    return marked


def removals(marked: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``post_id`` and ``removed``: how many rows of each table went with each erased post."""
    counts = [rows.where(F.col(ERASED).isNotNull()).groupBy(F.col(ERASED).alias("post_id")).agg(F.count(F.lit(1)).alias("removed"))
              .select(F.lit(name).alias("source"), "post_id", "removed") for name, rows in marked.items()]
    record = counts[0]
    for more in counts[1:]:
        record = record.unionByName(more)
    return record


def remaining(marked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without their erased rows; quotes of erased posts are emptied."""
    left = {name: rows.where(F.col(ERASED).isNull()).drop(ERASED) for name, rows in marked.items() if name != "quoted_status"}
    left["statuses"] = marked["quoted_status"].withColumn("quoted_status", F.when(F.col(ERASED).isNull(), F.col("quoted_status"))).drop(ERASED)
    return left
