"""Dropping lines that recur across documents.

Every line is reduced to a key hash.  The hashes are range-partitioned
together with document and position and sorted by them, so a frequent line
spreads over several partitions and each partition streams through its
lines, marking where a document meets a line first.  Lines that enough
documents hold are looked up again, the most common ones in many tasks each,
and what comes back per document is a bitmap of dropped lines in 64-line words, all-zero words left out; no text
moves until the bitmap is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.tables import corpus_table, without
from postlens.workspace import cut_lineage

#: So many lines, the most common ones, are looked up in so many parts each.  Of the lines beyond them, none makes up more
#: than a thousandth of all.
COMMON_LINES, PARTS = 1000, 32

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: F.Column) -> F.Column:
    """The text split at line feeds; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: F.Column) -> F.Column:
    """A line as it is compared: ASCII white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


def dropped_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id``, ``twin`` (a hash that tells documents
    of one id apart) and ``dropped``, an array of (word, bits).

    A line goes if its key has at least ``least_length`` characters and occurs in
    at least ``least_documents`` documents; ``keep_first`` spares its first occurrence
    by document and position.  Rows equal in id and text are one document."""
    keys = F.transform(text_lines(F.col("text")), line_key)
    hashed = F.transform(keys, lambda k: F.when(F.length(k) >= least_length, F.struct(
        F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))
    # Written once, so that texts are not split again to find the ranges and to look lines up.
    lines = cut_lineage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("twin"), F.posexplode(hashed).alias("pos", "key"))
                        .where(F.col("key").isNotNull()).select("key.a", "key.b", "doc_id", "twin", "pos"))
    place = ["a", "b", "doc_id", "twin"]
    ordered = lines.repartitionByRange(*place).sortWithinPartitions(*place, "pos")
    streamed = ordered.withColumn("first", F.row_number().over(Window.partitionBy(*place).orderBy("pos")) == 1)
    frequent = (streamed.groupBy("a", "b")
                .agg(F.count_if("first").alias("n"), F.count(F.lit(1)).alias("lines"), F.min(F.struct("doc_id", "twin", "pos")).alias("first_place"))
                .where(F.col("n") >= least_documents).drop("n"))
    common = F.broadcast(frequent.orderBy(F.desc("lines"), "a", "b").limit(COMMON_LINES).select("a", "b", F.lit(PARTS).alias("parts")))
    one = F.lit(1)
    looked_up = lines.join(common, ["a", "b"], "left").withColumn("part", F.pmod(F.hash("twin", "pos"), F.coalesce("parts", one))).drop("parts")
    drop = looked_up.join(frequent.join(common, ["a", "b"], "left").select(
        "a", "b", "first_place", F.explode(F.sequence(F.lit(0), F.coalesce("parts", one) - 1)).alias("part")), ["a", "b", "part"])
    if keep_first:
        drop = drop.where(~F.struct("doc_id", "twin", "pos").eqNullSafe(F.col("first_place")))
    word = F.shiftright("pos", 6)
    # A repeated row brings the same bit again, which changes nothing.
    bits = F.bit_or(F.expr("shiftleft(1L, pos & 63)"))
    return (drop.groupBy("doc_id", "twin", word.alias("word")).agg(bits.alias("bits"))
            .groupBy("doc_id", "twin").agg(F.collect_list(F.struct("word", "bits")).alias("dropped")))


def drop_lines(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` with ``text`` left of its recurring lines, and ``n_lines`` (before) and
    ``n_dropped`` added.  ``rules`` are those of :func:`dropped_lines`."""
    bitmaps = (dropped_lines(docs, **rules)
               .select(F.col("doc_id").alias("__id"), F.col("twin").alias("__twin"), F.col("dropped").alias("__dropped")))
    rows = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    joined = rows.join(bitmaps, (F.col("__key") == F.col("__twin")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    lines = text_lines(F.col("text"))
    # Positions of set bits, then the positions left, both in time linear in the lines.
    gone = F.flatten(F.transform("__dropped", lambda w: F.filter(
        F.sequence(w["word"] * 64, w["word"] * 64 + 63), lambda i: F.getbit(w["bits"], F.pmod(i, F.lit(64))) == 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    whole = F.col("__dropped").isNull()
    return joined.select(
        *[F.when(whole, F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in without(docs, ["n_lines", "n_dropped"])],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.when(whole, F.lit(0)).otherwise(F.size(gone)).cast("bigint").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                   F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: What :func:`deduplicated_lines` returns.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), frequent AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (f.key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN frequent f ON k.key = f.key
GROUP BY doc_id
"""
