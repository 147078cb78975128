"""Finding near-duplicate documents with one-permutation MinHash.

A document is the set of its word shingles.  One hash per shingle fills all
bins of a signature: the hash's high bits choose the bin, and the smallest
hash in a bin stays.  An empty bin copies a filled one by its own random
order of the bins (optimal densification), so that two signatures agree in a
bin as often as their sets overlap.  Groups of bins are banded into buckets,
and every bucket links its documents to one hub instead of to each other,
which bounds the pairs by the documents.  Each link is confirmed on the full
sets, and the connected documents form a class.  A hub can be too far from
two documents that are near each other, so buckets that still hold several
classes are then searched for every link between them.

Documents with equal sets are one node from the start, so a text that is
copied a million times costs one.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.tables import corpus_table, scan_texts
from postlens.operators.graph import connected_components
from postlens.workspace import cut_lineage

#: Signature bins, and bins per band.  Of two documents at similarity 0.8, one pair in
#: twenty thousand shares no band.
BINS, BAND_BINS = 128, 5
BANDS = BINS // BAND_BINS
#: Buckets choose their hubs by this many different orders.
HUB_ORDERS = 3
#: Shingles on each side of a block in which the classes of a bucket are compared.
BLOCK_SHINGLES = 2 ** 19

_random = np.random.Generator(np.random.PCG64(20240304))
BYTE_VALUES = _random.integers(0, 2 ** 64, 256, dtype=np.uint64)
#: For each bin, the order in which it looks for a filled one.
BIN_ORDERS = np.argsort(_random.random((BINS, BINS)), axis=1)
#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2 ** 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class RunningHash:
    """Hashes of any stretches of a byte string, from running sums over its bytes."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def sums(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) >= len(self.powers):
            for name, base in (("powers", BASE), ("inverses", UNBASE)):
                steps = np.full(2 * len(codes), base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return np.concatenate((np.zeros(1, dtype=np.uint64),
                               np.cumsum(BYTE_VALUES[codes] * self.powers[:len(codes)], dtype=np.uint64)))

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def shingle_hashes(hashes: RunningHash, text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``words`` words, A-Z lower-cased; of all
    words if there are fewer; none without words."""
    plain = b" ".join(text.lower().split()) if text else b""
    if not plain:
        return np.zeros(0, dtype=np.uint64)
    codes = np.frombuffer(plain, dtype=np.uint8)
    spaces = np.flatnonzero(codes == 32)
    starts, ends = np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(codes)]))
    more = min(words, len(starts)) - 1
    return np.unique(hashes.between(hashes.sums(codes), starts[:len(starts) - more], ends[more:]))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in every bin; ``hashes`` are sorted and not empty."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    smallest, filled = np.zeros(BINS, dtype=np.uint64), np.zeros(BINS, dtype=bool)
    smallest[bins[first]], filled[bins[first]] = hashes[first], True
    empty = np.flatnonzero(~filled)
    orders = BIN_ORDERS[empty]
    smallest[empty] = smallest[orders[np.arange(len(empty)), filled[orders].argmax(axis=1)]]
    return smallest


def band_keys(bins: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in bins[:BANDS * BAND_BINS].reshape(BANDS, BAND_BINS).T:
        key = mixed(key * np.uint64(BASE) + column)
    return key


def sketch_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit name of the whole set (``set_a``, ``set_b``) and its band keys."""
    def make_scan():
        hashes = RunningHash()

        def scan(texts):
            sets = [shingle_hashes(hashes, t, shingle_words) for t in texts]
            names = [(h.sum(dtype=np.uint64), mixed(h ^ np.uint64(BASE)).sum(dtype=np.uint64)) for h in sets]
            return ([len(h) for h in sets], *[np.array([n[i] for n in names], dtype=np.uint64).view(np.int64) for i in (0, 1)],
                    [band_keys(signature(h)).view(np.int64) if len(h) else [] for h in sets])
        return scan
    return scan_texts(docs, make_scan, "n_shingles long, set_a long, set_b long, bands array<long>", keep=["doc_id"])


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the full set as hashes."""
    def make_scan():
        hashes = RunningHash()
        return lambda texts: [[shingle_hashes(hashes, t, shingle_words).view(np.int64) for t in texts]]
    return scan_texts(docs, make_scan, "shingles array<long>", keep=["doc_id"])


def joining_links(block: pa.Table, ratio: Fraction) -> pa.Table:
    """Links that join the classes of a block: every document that ``seeks`` is compared with
    all documents of other classes, except classes that an earlier link has joined to its own."""
    sets, classes = block["shingles"].combine_chunks(), block["class"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    group = classes.dictionary_encode().indices.to_numpy().copy()
    own = np.zeros(len(distinct), dtype=bool)
    links: list[tuple[int, int]] = []
    for at in np.flatnonzero(block["seeks"].to_numpy()).tolist():
        if (group == group[at]).all():
            break
        mine = codes[starts[at]:starts[at] + sizes[at]]
        own[mine] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        near = np.flatnonzero((shared * ratio.denominator >= (sizes + sizes[at] - shared) * ratio.numerator) & (group != group[at]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(at, other) for other in near[first].tolist()]
        group[np.isin(group, joined)] = group[at]
    return pa.table({name: classes.take(pa.array([link[i] for link in links], pa.int64())) for i, name in enumerate(("src", "dst"))})


def links_between_classes(members: DataFrame, full: DataFrame, ratio: Fraction) -> DataFrame:
    """Links (``src``, ``dst``) between classes that share a bucket, so that no pair of a bucket is left that could join two.

    ``members`` has ``key``, ``node``, ``n_shingles`` and ``class`` for every document of a
    bucket.  Documents outside a bucket's largest class are compared with all of the
    bucket.  Both sides are dealt into blocks of bounded size, so that a large bucket
    is the work of many tasks and its pairs are never rows."""
    open_buckets = (members.groupBy("key", "class").agg(F.sum("n_shingles").alias("size"), F.count(F.lit(1)).alias("n"))
                    .groupBy("key").agg(F.max(F.struct("size", "class")).alias("largest"), F.sum("size").alias("size"),
                                        F.sum("n").alias("n"), F.count(F.lit(1)).alias("classes"))
                    # The two documents of a pair have been compared.
                    .where((F.col("classes") > 1) & (F.col("n") > 2))
                    .select("key", F.col("largest.class").alias("largest"),
                            F.ceil((F.col("size") - F.col("largest.size")) / BLOCK_SHINGLES).cast("int").alias("rows"),
                            F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("columns")))
    row, column = F.pmod(F.xxhash64(F.lit(1), "node"), F.col("rows")), F.pmod(F.xxhash64("node"), F.col("columns"))
    compared = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.cast("long").alias("row"), column.alias("column")))
    seeking = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(row.alias("row"), j.cast("long").alias("column")))
    seeks = F.col("class") != F.col("largest")
    blocks = (members.join(open_buckets, "key")
              .select("key", "node", "class", seeks.alias("outside"), row.alias("own_row"),
                      F.explode(F.when(seeks, F.array_union(compared, seeking)).otherwise(compared)).alias("block"))
              .select("key", "node", "class", "block.*", (F.col("outside") & (F.col("block.row") == F.col("own_row"))).alias("seeks"))
              .join(full.withColumnRenamed("doc_id", "node"), "node").drop("node"))
    kind = members.schema["class"].dataType
    return blocks.groupBy("key", "row", "column").applyInArrow(
        lambda block: joining_links(block, ratio), T.StructType([T.StructField("src", kind), T.StructField("dst", kind)]))


def linked_classes(links: DataFrame) -> DataFrame:
    """``v`` and ``label``, the smallest document that links lead to."""
    return connected_components(links.select(F.col("src").alias("v")).unionByName(links.select(F.col("dst").alias("v"))), links)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Class every document of ``docs`` (``doc_id``, ``text``) with its near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    lead to.  Null and empty texts have no shingles and are linked with nothing, nor are
    rows without an id.  Rows that share an id share its class."""
    ratio = Fraction(threshold).limit_denominator(1000)
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(sketch_texts(docs, shingle_words))
    linked = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = cut_lineage(linked.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "bands")).alias("s"), F.max("n_shingles").alias("n_shingles"))
                       .select("set_a", "set_b", F.col("s.doc_id").alias("node"), "n_shingles", "s.bands"))
    buckets = sets.select("node", "n_shingles", F.posexplode("bands").alias("band", "key"))
    order = F.xxhash64(F.pmod("band", F.lit(HUB_ORDERS)), "node")
    hubs = (buckets.groupBy("band", "key").agg(F.min(F.struct(order.alias("order"), "node")).alias("hub"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("band", "key", F.col("hub.node").alias("hub")))
    members = cut_lineage(buckets.join(hubs, ["band", "key"]).select("key", "node", "n_shingles", "hub"))
    candidates = cut_lineage(members.where(F.col("node") != F.col("hub"))
                             .select(F.least("node", "hub").alias("src"), F.greatest("node", "hub").alias("dst")).distinct())
    ends = candidates.select(F.col("src").alias("doc_id")).unionByName(candidates.select(F.col("dst").alias("doc_id"))).distinct()
    full = cut_lineage(shingle_sets(docs.join(ends, "doc_id"), shingle_words))
    both = (candidates.join(full.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a")), "src")
            .join(full.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b")), "dst"))
    shared = F.size(F.array_intersect("a", "b"))
    links = cut_lineage(both.where(shared * ratio.denominator >= (F.size("a") + F.size("b") - shared) * ratio.numerator)
                        .select("src", "dst"))
    classes = linked_classes(links)
    classed = members.join(classes.withColumnRenamed("v", "node"), "node", "left").select("key", "node", "n_shingles", F.coalesce("label", "node").alias("class"))
    further = cut_lineage(links_between_classes(classed, full, ratio).distinct())
    if not further.isEmpty():
        joined = linked_classes(further)
        classes = (classes.join(joined.select(F.col("v").alias("label"), F.col("label").alias("joined")), "label", "left")
                   .select("v", F.coalesce("joined", "label").alias("label"))
                   .unionByName(joined.join(classes, "v", "left_anti")))
    named = (sets.select("set_a", "set_b", "node").join(classes.withColumnRenamed("v", "node"), "node", "left")
             .select("set_a", "set_b", F.coalesce("label", "node").alias("component")))
    unlinked = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (sketches.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(unlinked, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class by four-word shingles, and whether it stands for the class."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
