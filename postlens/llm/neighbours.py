"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every vector has one long string of hash bits per tree, one bit for each
random hyperplane.  A tree is the sorted array of its strings, in which the
vectors that share a prefix with a query lie side by side.  A query descends
every tree to its longest match, then ascends all trees together, one bit at a
time, and meets more candidates at each step.  It stops once a vector as near as
its k-th best would have been met with the wanted probability, so easy
queries stay cheap and hard ones are not cut short.

The table is indexed in blocks of one Arrow batch, every row in one block.  The
queries go to all blocks in passes of bounded size, and the best of each
block meet in a last ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.tables import corpus_table

TREES, BITS = 24, 32
#: Probability with which a vector as near as the k-th best found has been met.
RECALL = 0.97
#: Bytes of query vectors that a pass sends to the executors.
PASS_BYTES = 16_000_000


class Forest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        self.offsets = np.linalg.norm(vectors - self.centre, axis=1)
        self.planes = np.random.Generator(np.random.PCG64(7)).standard_normal((vectors.shape[1], TREES * BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One string of ``BITS`` bits per vector and tree."""
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def ranges(self, strings: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in each tree the strings lie that match a query's but for its last ``free`` bits."""
        low = strings >> free << free
        find = lambda keys: np.stack([np.searchsorted(self.sorted[:, t], keys[:, t]) for t in range(TREES)], axis=1)
        return find(low), find(low + (1 << free))

    def search(self, query: np.ndarray, k: int, steps: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices and distances of at least ``k`` near vectors, all met ones up to the
        k-th distance.  ``steps`` holds the query's ranges by free bits."""
        distance = np.full(len(self.vectors), np.inf)
        met = own.copy()
        away = query - self.centre
        length = float(np.linalg.norm(away))
        limit = math.inf
        for free, (low, high) in enumerate(steps):
            new = np.zeros(len(met), dtype=bool)
            for tree, (a, b) in enumerate(zip(low.tolist(), high.tolist(), strict=True)):
                if a < b:
                    new[self.order[a:b, tree]] = True
            fresh = np.flatnonzero(new & ~met)
            if len(fresh):
                met[fresh] = True
                distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            if free < BITS and np.count_nonzero(np.isfinite(distance)) >= k:
                best = np.argpartition(distance, k - 1)[:k]
                limit = float(distance[best].max())
                cosine = (length ** 2 + self.offsets[best] ** 2 - distance[best] ** 2) / np.maximum(2 * length * self.offsets[best], 1e-300)
                agree = 1 - float(np.arccos(np.clip(cosine, -1, 1)).max()) / math.pi
                if 1 - (1 - agree ** (BITS - free)) ** TREES >= RECALL:
                    break
        found = np.flatnonzero(np.isfinite(distance) & (distance <= limit))
        return found, distance[found]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without null, empty and zero vectors
    and those with null or non-finite components."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("embedding"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (the distance); ties go to the smaller id.  A query does not find rows of its own
    id, and vectors of another length than its own.  Every id asks once, with its smallest vector if it has several, and is
    found once, at its nearest vector."""
    spark = vectors.sparkSession
    corpus, queries = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    size = queries.agg(F.sum(F.size("embedding") * 8)).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    found = None
    for i in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).collect()
        by_length: dict[int, list] = {}
        for r in rows:
            by_length.setdefault(len(r["embedding"]), []).append(r)
        shared = spark.sparkContext.broadcast([(np.array([r["vec_id"] for r in same]), np.array([r["embedding"] for r in same]))
                                               for same in by_length.values()])
        part = corpus.mapInArrow(_block_search(shared, k), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _block_search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lists = batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            values, starts = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lengths)))
            for query_ids, queries in shared.value:
                same = np.flatnonzero(lengths == queries.shape[1])
                if not len(same):
                    continue
                forest = Forest(values[starts[same][:, None] + np.arange(queries.shape[1])])
                strings = forest.strings(queries)
                # Rows that repeat an id must not push out others.
                wanted = k + len(same) - len(np.unique(ids[same]))
                steps = [forest.ranges(strings, free) for free in range(BITS + 1)]
                for q, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
                    found, distances = forest.search(query, wanted, [(low[q], high[q]) for low, high in steps], ids[same] == query_id)
                    order = np.lexsort((ids[same][found], distances))
                    _, first = np.unique(ids[same][found][order], return_index=True)
                    best = order[np.sort(first)[:k]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query_id)), pa.array(ids[same][found[best]]), pa.array(distances[best])],
                        names=["query_id", "vec_id", "score"])
    return run


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
