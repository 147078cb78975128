"""Ranking documents for texts by the terms they share.

Documents are indexed in blocks.  A block keeps, for every term of the
queries, the documents that hold it, sorted by the impact the term has there.
A query reads the lists of its terms side by side from the top and never looks
a document up: what it has read of a document is the least it can score, and
the next entries of the lists not yet met with it bound how much it can
still gain.  Reading ends once the best documents, their order and their scores are
certain.  The best of each block then compete for the final ranks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from postlens.llm.tables import corpus_table, scan_texts
from postlens.llm.toxicity import words
from postlens.workspace import cut_lineage

#: Documents returned for each query.
BEST = 10
#: Characters of query text that are searched for in one pass over the documents.
PASS_CHARACTERS = 2_000_000
#: Entries of a block's lists, which bound the memory of a task.
BLOCK_ENTRIES = 2_000_000
#: Entries read from each list before the first look at the scores; each later round reads four times as deep.
FIRST_READ = 256


class ImpactLists:
    """For every term, the documents of a block that hold it and the term's impact in them, greatest first."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_documents: int):
        order = np.lexsort((documents, -impacts, terms))
        self.terms, self.documents, self.impacts = terms[order], documents[order], impacts[order]
        self.n_documents = n_documents

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents that score most, above 0, with their scores; of equal ones the first."""
        lists = []
        for term, weight in weights.items():
            start, end = np.searchsorted(self.terms, [term, term + 1])
            if weight > 0 and start < end:
                lists.append((self.documents[start:end], self.impacts[start:end] * weight))
        least = np.zeros(self.n_documents, dtype=np.int64)
        read, depth = 0, FIRST_READ
        while True:
            for documents, gains in lists:
                least[documents[read:depth]] += gains[read:depth]
            # A document can still gain the next entry of every list in which it was not met.
            coming = [int(gains[depth]) if depth < len(gains) else 0 for _, gains in lists]
            most = least + sum(coming)
            for (documents, _), gain in zip(lists, coming, strict=True):
                if gain:
                    most[documents[:depth]] -= gain
            bar = max(1, int(np.partition(least, -k)[-k])) if len(least) > k else 1
            able = np.flatnonzero(most >= bar)
            if (most[able] == least[able]).all():
                found = able[np.argsort(-least[able], kind="stable")[:k]]
                return found, least[found]
            read, depth = depth, 4 * depth


def _term_counts(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms in the text), and the query terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def make_scan():
        get = shared.value.get

        def scan(texts):
            sizes, terms, counts = [], [], []
            for text in texts:
                tokens = words(text)
                found = np.fromiter(map(get, tokens, repeat(-1)), dtype=np.int32, count=len(tokens))
                term, count = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(tokens))
                terms.append(term)
                counts.append(count)
            return sizes, terms, counts
        return scan

    return scan_texts(docs, make_scan, "n long, terms array<int>, counts array<long>", keep=["doc_id"])


def _search_blocks(counted: DataFrame, item_type: T.DataType, queries: list[tuple[object, dict[int, int]]],
                   n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every block for every query."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)
    schema = T.StructType([T.StructField("item_id", item_type), counted.schema["doc_id"], T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def search(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(batches)
        # Equal scores go by id, so documents are numbered in the order of their ids.
        block = block.take(pc.sort_indices(block["doc_id"], null_placement="at_end")).combine_chunks()
        terms, counts = (block[c].combine_chunks() for c in ("terms", "counts"))
        held = np.asarray(pc.list_value_length(terms))
        documents = np.repeat(np.arange(block.num_rows, dtype=np.int32), held)
        tf, n = np.asarray(counts.flatten()), np.asarray(block["n"])
        length = 100 - 75 + 75 * n * n_documents // n_terms
        lists = ImpactLists(np.asarray(terms.flatten()), documents, 1_000_000_000 * tf // (1000 * tf + 8 * length[documents]), block.num_rows)
        items, found, scores = [], [], []
        for item, weights in shared.value:
            best, score = lists.best(weights, k)
            items += [item] * len(best)
            found.append(best)
            scores.append(score)
        ids = block["doc_id"].take(pa.array(np.concatenate(found)))
        return pa.RecordBatch.from_arrays([pa.array(items, type=arrow.field("item_id").type), ids.combine_chunks(),
                                           pa.array(np.concatenate(scores))], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, entries = [], 0
        for batch in batches:
            block.append(batch)
            entries += len(batch.column(2).flatten()) + batch.num_rows
            if entries >= BLOCK_ENTRIES:
                yield search(block)
                block, entries = [], 0
        if entries:
            yield search(block)

    return counted.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, A-Z lower-cased.  A term weighs more the
    fewer documents hold it, and counts for more the more often it occurs in a text and
    the shorter that text is.  Documents that score 0 are left out; equal scores are
    ranked by ``doc_id``, null last.  Every row of ``docs`` is a document.  Repeated
    rows of ``queries`` count once, and different texts of one ``item_id`` make one query.
    Null and empty texts have no terms: such documents are never found and such queries find nothing."""
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARACTERS))
    found = []
    for i in range(passes):
        terms = defaultdict(Counter)
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect():
            terms[item].update(words(text))
        ids = {term: n for n, term in enumerate(sorted(set().union(*terms.values())))}
        counted = cut_lineage(_term_counts(docs, ids))
        n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for t, n in holders.items()}
        weighted = [(item, {ids[t]: weight[ids[t]] * n for t, n in counts.items() if ids[t] in weight})
                    for item, counts in terms.items()]
        found.append(_search_blocks(counted.where(F.size("terms") > 0), items.schema["item_id"].dataType,
                                    [(item, w) for item, w in weighted if w], n_documents, n_terms, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    return rank_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
