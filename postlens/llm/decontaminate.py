"""Finding and cutting benchmark passages in training text.

The benchmark items' words form one generalised suffix automaton: a state for
every set of word sequences that occur at the same places.  A document's
words stream through it, and at each word the automaton knows the longest
sequence ending there that occurs in some item.  Where that reaches a window
(ten words, or a whole shorter item), the window's words are marked and its
items are named.  Only runs of words that all occur in the benchmark can hold
a window, so the stream skips everything else.
"""

from __future__ import annotations

import math
import re
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postlens.llm.tables import corpus_table, scan_texts, without
from postlens.llm.toxicity import WORD_BYTES, words
from postlens.workspace import cut_lineage

#: Words of an item that make a match.
WINDOW = 10
#: Characters of benchmark text in one automaton.  A larger benchmark is matched in
#: several passes, so that an automaton on an executor never outgrows this.
PASS_CHARACTERS = 2_000_000


class ItemAutomaton:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, text in items:
            codes = [self.ids.setdefault(w, len(self.ids)) for w in words(text)]
            if codes:
                coded.append((item, codes))
                last = 0
                for code in codes:
                    last = self._extend(last, code)
        self.shortest = min((min(window, len(codes)) for _, codes in coded), default=0)
        # Items by the state that holds their window and the window's length.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, codes in coded:
            size, state, length = min(window, len(codes)), 0, 0
            for code in codes:
                state, length = self.step(state, length, code)
                if length >= size:
                    self.windows.setdefault(self._suffix(state, size), {}).setdefault(size, set()).add(item)
        # The nearest state at or above each one that holds windows, so a match finds all that end there.
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.windows else self.above[self.link[state]]

    def _extend(self, last: int, code: int) -> int:
        old = self.next[last].get(code)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, code, old)
        new = self._add({}, self.length[last] + 1, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][code]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, code, old)
        return new

    def _add(self, transitions: dict[int, int], length: int, link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, code: int, old: int) -> int:
        """Give the shorter sequences of ``old`` a state of their own."""
        new = self._add(dict(self.next[old]), self.length[last] + 1, self.link[old])
        self.link[old] = new
        while last >= 0 and self.next[last].get(code) == old:
            self.next[last][code] = new
            last = self.link[last]
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, code: int) -> tuple[int, int]:
        """The longest match after one more word."""
        while code not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.next[state][code], length + 1

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(tokens) < self.shortest:
            return spans, items
        codes = np.fromiter(map(self.ids.get, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes >= 0, [False])).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, code in enumerate(codes[start:end].tolist(), start + 1):
                state, length = self.step(state, length, code)
                if length < self.shortest:
                    continue
                longest, holder = 0, self.above[state]
                while holder > 0:
                    for size, names in self.windows[holder].items():
                        if size <= length:
                            longest = max(longest, size)
                            items |= names
                    holder = self.above[self.link[holder]]
                if longest:
                    first = at - longest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, items


class BenchmarkItems:
    """Items as they travel to the executors.  Their automaton is built once in each Python worker, at its first task."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ItemAutomaton:
        return ItemAutomaton(self.items, self.window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``leaks`` (word spans that occur in the benchmark, in order; spans
    from different passes may overlap) and ``leaked_items`` (ids as strings, sorted) to ``docs``.

    ``benchmark`` has ``item_id`` and ``text``.  Null and empty texts have no words and
    match nothing; an item without an id is named by the empty string."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("binary").alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(characters / PASS_CHARACTERS))
    names = [f"leaks_{i}" for i in range(passes)]
    for i, name in enumerate(names):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkItems([(r["item"], r["text"]) for r in part], window))
        last = i == passes - 1
        docs = scan_texts(docs, _leak_scan(shared),
                          f"n_words long, {name} struct<spans: array<struct<start: int, end: int>>, items: array<string>>",
                          keep=[*keep, *names[:i]] if last and keep is not None else None)
        if not last:
            docs = cut_lineage(docs)
    leaks = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names]))).alias("leaks")
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("leaked_items")
    return docs.select(*[F.col(f"`{c}`") for c in without(docs, [*names, "leaks", "leaked_items"])], leaks, found)


def _leak_scan(shared):
    def make_scan():
        automaton = shared.value.automaton

        def scan(texts):
            tokens = [words(t) for t in texts]
            found = [automaton.find(t) for t in tokens]
            return [len(t) for t in tokens], [{"spans": [{"start": a, "end": b} for a, b in spans], "items": list(items)}
                                              for spans, items in found]
        return scan
    return make_scan


def leaked_words(leaks: F.Column) -> F.Column:
    """How many words the sorted spans cover together."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(leaks, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


@F.pandas_udf(StringType())
def _without_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(value, leaks):
        if value is None:
            return None
        raw = value.encode()
        places = [m.span() for m in re.finditer(rb"\S+", raw.translate(WORD_BYTES))]
        kept, end = [], 0
        for leak in leaks:
            first, last = places[leak["start"]][0], places[leak["end"] - 1][1]
            kept.append(raw[end:max(first, end)])
            end = max(last, end)
        return b"".join([*kept, raw[end:]]).decode()
    return pd.Series([cut(v, leaks) for v, leaks in zip(text, spans, strict=True)], dtype=object)


def cut_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_leaked: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts of ``docs`` and drop documents of
    which more than the share ``most_leaked`` is benchmark text.  All columns stay,
    and so do clean rows, whatever their columns hold."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = find_leaks(docs.select(F.struct(*others, F.lit(0).alias("_")).alias("rest"), "text"), benchmark, window)
    leaky = F.size("leaks") > 0
    kept = found.where(~leaky | (leaked_words(F.col("leaks")) <= F.lit(most_leaked) * F.col("n_words")))
    text = F.when(leaky, _without_spans(F.when(leaky, F.col("text")), F.col("leaks"))).otherwise(F.col("text"))
    return kept.select(*[text.alias("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and from which items."""
    found = find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    hit = leaked_words(F.col("leaks"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
