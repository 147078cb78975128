"""Graph jobs on DataFrames: connected components, PageRank, and pointer chains.

Each iteration is a join and an aggregation keyed on vertex ids; state lives
in DataFrames whose lineage is cut with ``checkpoint()`` every few rounds, so
no vertex set or edge list ever passes through the driver.  Convergence is
checked with distributed counts.  Hub vertices are hot join keys; adaptive
skew-join handling splits them across tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.workspace import cut_large

CHECKPOINT_EVERY = 5


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (treated as
    undirected).  Each round hooks every vertex to the smallest label among
    its neighbours, then shortcuts labels through their own labels, which
    halves path lengths and converges in about log(diameter) rounds."""
    und = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct())
    und = cut_large(und)
    labels = cut_large(vertices.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        hooked = (und.join(labels.withColumnRenamed("v", "src"), "src")
                  .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("nl")))
        step = (labels.join(hooked, "v", "left")
                .select("v", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")))
        jump = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left")
                .select(F.col("a.v").alias("v"), F.col("a.old").alias("old"),
                        F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jump = cut_large(jump)
        labels = jump.select("v", "label")
        if jump.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all vertices.

    ``edges`` holds distinct ``src``/``dst`` pairs.  Iterates until the L1 change
    of the rank vector falls below ``tol``; ranks sum to 1.  Each round is one
    join, one aggregation and one distributed sum that yields both the change
    and the dangling mass for the next round.  Rounds are cached and the
    lineage is cut every few rounds."""
    verts = cut_large(vertices.select("v").distinct())
    n = verts.count()
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    e = cut_large(edges.join(out, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")))
    has_out = out.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    ranks = cut_large(verts.join(has_out, "v", "left")
                        .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                                F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    cached = None
    for i in count():
        contrib = (e.join(ranks.select(F.col("v").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, "v", "left")
               .select("v", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = cut_large(new) if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1 else new.persist()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        if cached is not None:
            cached.unpersist()
        cached = new
        ranks = new.drop("old").hint("merge")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("v", "rank")


def follow_pointers(links: DataFrame) -> DataFrame:
    """Walk ``id -> next`` pointers to the end of each chain by pointer doubling.

    ``links`` has ``id`` and ``next`` for every vertex that points somewhere.
    A walk continues while the vertex reached has a pointer.  Returns ``id``,
    ``root`` (the last vertex reached) and ``depth`` (pointers followed); both
    are null when the walk enters a cycle.  Each round doubles the distance
    covered, so chains of length L need about log2(L) rounds.  While any
    acyclic walk is unfinished, every round finishes at least one more; a
    round that finishes none means only walks caught in cycles are left."""
    state = links.select("id", F.col("next").alias("tgt"), F.lit(1).cast("bigint").alias("depth"))
    pointer_ids = links.select(F.col("id").alias("tgt"), F.lit(False).alias("end"))
    state = cut_large(state.join(pointer_ids, "tgt", "left")
                        .select("id", "tgt", "depth", F.coalesce("end", F.lit(True)).alias("done")))
    open_walks = state.where(~F.col("done")).count()
    while open_walks:
        nxt = state.select(F.col("id").alias("tgt"), F.col("tgt").alias("tgt2"),
                           F.col("depth").alias("d2"), F.col("done").alias("done2"))
        stepped = state.join(nxt, "tgt", "left").select(
            "id",
            F.when(F.col("done"), F.col("tgt")).otherwise(F.col("tgt2")).alias("tgt"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("d2")).alias("depth"),
            F.when(F.col("done"), True).otherwise(F.col("done2")).alias("done"))
        state = cut_large(stepped)
        still_open = state.where(~F.col("done")).count()
        if still_open == open_walks:
            break
        open_walks = still_open
    return state.select("id", F.when(F.col("done"), F.col("tgt")).alias("root"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))
