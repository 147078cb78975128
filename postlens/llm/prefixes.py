"""The prefix tree of conversations: which openings they share, and what sharing saves.

A prefix is known by its depth and the exclusive or of hashes of its turns and their
places, so the texts never move.  Most prefixes belong to one
conversation only.  A count-min sketch finds them: a prefix falls into one
cell of each of its rows, and a cell that counted one proves that no
other conversation starts like this, nor like any longer prefix.  Such tails are complete
where they stand; only prefixes that may be shared are grouped exactly.

In the tree, the smallest member of a node stands for it.  A conversation
stands for its longest prefixes, down from some depth, so what a subtree adds up to is the
sum, over the node's members, of what each adds from that depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.workspace import cut_lineage

#: Cells in each of the sketch's two rows at most.  The sketch reaches every task as
#: one bit a cell, 16 MB at most.  More prefixes than it can tell apart are grouped exactly.
MOST_CELLS = 1 << 26
#: Nodes with more than this share of all grouped prefixes send their id to their children by
#: broadcast instead of a join on one hot key; there can be no more than 10,000 of them.
BUSY_SHARE = 1e-4

NODE = ["depth", "u", "v"]
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for every conversation and depth, the empty prefix included."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    spoken = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(True).alias("spoken"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.length(said[1]).cast("bigint").alias("chars"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", F.lit(False).alias("spoken"), *[F.lit(None).cast(spoken.schema[c].dataType).alias(c) for c in ("turn", "a", "b")],
        F.lit(0).cast("bigint").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("spoken", F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = spoken.union(roots).withColumn("depth", F.row_number().over(order).cast("bigint") - 1)
    keyed = placed.select("conv_id", "depth", "chars", F.lead("depth").over(order).isNull().alias("last"), *[
        F.bit_xor(F.when(F.col("spoken"), F.xxhash64("depth", c)).otherwise(0)).over(so_far).alias(name) for name, c in (("u", "a"), ("v", "b"))],
        *[c for c in ("spoken", "turn", "a", "b")])
    return keyed.select("conv_id", *NODE, "chars", "last", F.lag("u").over(order).alias("above_u"), F.lag("v").over(order).alias("above_v"))


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``tail``: whether the sketch proves that no other conversation has the prefix."""
    cells = min(MOST_CELLS, max(1 << 16, 1 << (8 * prefixes.count()).bit_length()))
    places = [F.pmod("u", F.lit(cells)), F.lit(cells) + F.pmod("v", F.lit(cells))]
    counted = (prefixes.select(F.explode(F.array(*places)).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
               .where("n > 1").groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 AS int))")).alias("bits"))
               .toArrow())
    words = np.zeros(2 * cells // 64, dtype=np.int64)
    words[counted["word"].to_numpy()] = counted["bits"].to_numpy()
    shared = prefixes.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def counted_one(first: pd.Series, second: pd.Series) -> pd.Series:
        many = [(shared.value[c.to_numpy() >> 6] >> (c.to_numpy() & 63)) & 1 for c in (first, second)]
        return pd.Series((many[0] & many[1]) == 0)

    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return prefixes.withColumn("one", counted_one(*places)).withColumn("tail", F.max("one").over(so_far)).drop("one")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, joined by commas in ascending order, of the conversations that are a node's whole prefix.
    Ids stream through the hash in order, so a text copied any number of times needs no memory."""
    schema = "depth long, u long, v long, ends_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == node:
                    digest.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])

    return (ends.select(*NODE, F.col("conv_id").cast("bigint").alias("conv_id")).repartition(*NODE)
            .sortWithinPartitions(*NODE, "conv_id").mapInArrow(run, schema))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of ``turns`` (``conv_id`` a whole number, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, from the empty one on; its members are the
    conversations that start with it.  Returned are ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``, null at the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (code points of last turns that the subtree holds
    once instead of once a member) and ``ends_sha256`` (the members that end here).

    Null roles and texts are empty, null turns come first, and turns of equal number are ordered by a hash of
    what they say.  Rows without ``conv_id`` are left out.  ``conversations`` may list ids that have no
    turns; they end at the root.  Without conversations there is no tree, so no rows."""
    prefixes = cut_lineage(_prefixes(turns, conversations))
    screened = cut_lineage(_screened(prefixes))
    maybe = screened.where(~F.col("tail"))
    groups = maybe.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                      F.max("chars").alias("chars"), F.min("last").alias("childless"))

    # What each conversation adds at the depths where it stands for the node, summed from the deepest up.
    own = groups.select("conv_id", "depth", F.lit(1).alias("own"), F.col("childless").cast("int").alias("leaf"),
                        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A deepest row that does not end its conversation is followed by a tail, which is one child with one leaf.
    deepest = F.row_number().over(up) == 1
    added = (maybe.join(own, ["conv_id", "depth"], "left")
             .withColumn("tails", (deepest & ~F.col("last")).cast("int"))
             .withColumn("child", F.coalesce(F.lag("own").over(up), F.lit(0)) + F.col("tails"))
             .withColumn("leaves", F.sum(F.coalesce("leaf", F.lit(0)) + F.col("tails")).over(below))
             .withColumn("saves", F.sum(F.coalesce("saved", F.lit(0))).over(below)))
    nodes = added.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saves").alias("saved_tokens"),
        F.max("above_u").alias("above_u"), F.max("above_v").alias("above_v"))
    nodes = (nodes.join(_hashed_ends(maybe.where("last")), NODE, "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256))))

    before = Window.partitionBy("conv_id").orderBy("depth")
    tails = screened.withColumn("under_tail", F.coalesce(F.lag("tail").over(before), F.lit(False))).where("tail").select(
        "conv_id", "depth", F.lit(1).cast("bigint").alias("n_convs"), (~F.col("last")).cast("bigint").alias("n_children"),
        F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(EMPTY_SHA256).alias("ends_sha256"),
        "above_u", "above_v", "under_tail")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = tails.where("under_tail").withColumn("parent_conv_id", F.col("conv_id")).select(result)
    hanging = nodes.drop("u", "v").unionByName(tails.where("NOT under_tail").drop("under_tail"))
    return _with_parents(hanging, groups, maybe.count()).select(result).unionByName(inner)


def _with_parents(hanging: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """Add ``parent_conv_id``, the conversation that stands for the node above."""
    busy = F.col("n_convs") > BUSY_SHARE * rows
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("u").alias("above_u"), F.col("v").alias("above_v"), "conv_id", "n_convs")
    at = ["depth", "above_u", "above_v"]
    found = hanging.join(F.broadcast(parents.where(busy).select(*at, F.col("conv_id").alias("busy_parent"))), at, "left")
    # Rows that have their parent are dealt out by their own id, under which the other join finds nothing.
    found = found.withColumn("above_u", F.when(F.col("busy_parent").isNull(), F.col("above_u")).otherwise(F.xxhash64("conv_id", "depth")))
    rest = parents.where(~busy).select(*at, F.col("conv_id").alias("rare_parent"))
    return found.join(rest, at, "left").withColumn("parent_conv_id", F.coalesce("busy_parent", "rare_parent"))
