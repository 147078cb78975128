"""Judging URLs by host and path rules through Bloom filter cascades.

A cascade tells exactly which keys of a known universe are listed, without
the list itself: its first Bloom filter encodes the listed keys, the second
the other keys of the universe that the first lets through, the third the
listed keys that the second lets through, and so on until nothing slips.
Looking a key up reads a few bits per level, so URLs are judged by column
expressions alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import corpus_table, without
from postlens.workspace import cut_lineage

#: At most this share of the keys that a filter does not encode slips through.
SLIPPING = 0.01
#: A filter has at least this many 64-bit words.
LEAST_WORDS = 16

#: Rules as (verdict, host, path): a rule fits its host and all subdomains if the path starts with the rule's.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


@dataclass(frozen=True)
class BloomFilter:
    words: list[int]
    level: int
    hashes: int

    def __call__(self, key: F.Column) -> F.Column:
        """Whether the filter lets a key through."""
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = lambda at: F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
        return reduce(lambda a, b: a & b, [hit(p) for p in bit_places(key, self.level, self.hashes, len(self.words))])


def bit_places(key: F.Column, level: int, hashes: int, words: int) -> list[F.Column]:
    return [F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(words * 64)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, level: int, others: int) -> BloomFilter:
    """A filter over column ``key``, through which no more of ``others`` other keys slip than it encodes, about.

    So each level of a cascade is as small as the list, however large the universe is.  The words are summed up on the executors."""
    n = max(1, keys.count())
    hashes = math.ceil(-math.log2(min(SLIPPING, n / max(1, others))))
    words = max(LEAST_WORDS, math.ceil(n * hashes / math.log(2) / 64))
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, hashes, words))).alias("at"))
    filled = (places.groupBy(F.shiftright("at", 6).cast("int").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect())
    table = [0] * words
    for r in filled:
        table[r["word"]] = r["bits"]
    return BloomFilter(table, level, hashes)


@dataclass(frozen=True)
class Cascade:
    levels: list[BloomFilter]

    def __call__(self, key: F.Column) -> F.Column:
        """Whether a key of the universe is listed: a key stopped by a filter is not
        in what that level encodes, which is listed keys on even levels."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            listed = F.when(~level(key), F.lit(i % 2 == 1)).otherwise(listed)
        return listed


def filter_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Build a cascade for the keys ``listed`` out of ``universe`` (both ``key``).  The only
    join is between the few keys that slip through the first filter and the list."""
    inside = cut_lineage(listed.select("key").distinct())
    levels = [bloom_filter(inside, 0, universe.agg(F.approx_count_distinct("key")).first()[0])]
    slipped = cut_lineage(universe.select("key").where(levels[0](F.col("key"))).distinct().join(inside, "key", "left_anti"))
    encoded, other = slipped, inside
    while not encoded.isEmpty():
        levels.append(bloom_filter(encoded, len(levels), other.count()))
        encoded, other = cut_lineage(other.where(levels[-1](F.col("key")))), encoded
    return Cascade(levels)


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: F.Column, path: F.Column, labels: int, path_lengths: list[int]) -> F.Column:
    """Every rule that could fit a URL, longest first: its host and parent domains of at most ``labels``
    labels, each with the start of its path in the lengths that rules have."""
    parts = F.split(host, r"\.")
    n = F.size(parts)
    domains = F.transform(F.sequence(F.greatest(F.lit(1), n - (labels - 1)), n), lambda i: F.array_join(F.slice(parts, i, n), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= k, F.substring(path, 1, k)) for k in path_lengths]))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    return F.transform(F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("key")))),
                       lambda s: s["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict`` to
    ``pages``.  ``rules`` has ``verdict`` (block or allow), ``host`` and ``path``.  A URL that no rule
    fits gets ``unlisted``; null and malformed URLs have an empty host and path."""
    lengths = sorted((r[0] for r in rules.select(F.length("path")).distinct().collect()), reverse=True)
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    universe = pages.select(F.explode(rule_keys(host, path, labels, lengths)).alias("key"))
    keys = rules.select("verdict", F.concat("host", "path").alias("key"))
    blocks, allows = (filter_cascade(universe, keys.where(F.col("verdict") == v)) for v in ("block", "allow"))
    rule = F.get(F.filter(F.col("__keys"), lambda k: blocks(k) | allows(k)), F.lit(0))
    kept = without(pages, ["host", "path", "rule", "verdict"])
    judged = (pages.withColumns({"__host": host, "__path": path})
              .withColumn("__keys", rule_keys(F.col("__host"), F.col("__path"), labels, lengths)).withColumn("__rule", rule))
    verdict = F.when(F.col("__rule").isNull(), F.lit(unlisted)).when(blocks(F.col("__rule")), F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(*[F.col(f"`{c}`") for c in kept], F.col("__host").alias("host"), F.col("__path").alias("path"),
                         F.col("__rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


#: What :func:`page_verdicts` returns.
PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), fitting AS (
    SELECT page_id, max_by(struct_pack(rule := r.host || r.path, verdict := r.verdict), length(r.host || r.path)) AS best
    FROM parsed p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    GROUP BY page_id
)
SELECT p.page_id, p.host, p.path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN fitting f ON p.page_id = f.page_id
"""
