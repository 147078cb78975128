"""Removing long byte strings that occur more than once, by run-length indexes.

Whether a string of, say, 200 bytes occurs elsewhere is decided in blocks of
text small enough to index.  Every string belongs to the block of its smallest
anchor (the smallest hash of 48 bytes in it), so equal strings meet in one
block.  Text whose anchors occur once has no copies and is never moved; pieces
that are equal as a whole are settled by their hashes; only pieces that share
an anchor but differ are indexed.

The index is the block's Burrows-Wheeler transform cut into runs of equal
bytes.  How far a position matches its neighbours in suffix order is sampled
at the ends of runs alone: inside a run, a position matches one byte less than
the position before it in the text.  So one pass in text order streams the
matching statistics of the whole block from the samples, and the more a
corpus repeats itself, the fewer samples there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.neardup import RunningHash
from postlens.llm.tables import corpus_table, scan_texts
from postlens.workspace import cut_lineage

#: Bytes hashed to choose the block in which a string meets its copies.
ANCHOR = 48
#: Bytes of text in a block, on average.
BLOCK_BYTES = 2_000_000
#: An anchor with more different surroundings than this would outgrow its block; its
#: strings are compared by hashes of their own instead.
CROWDED = 2_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:len(values) - span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span:width - span + size])


def pieces_of(hashes: RunningHash, text: bytes | None, length: int) -> tuple[np.ndarray, ...]:
    """Cut a text into pieces: runs of starts whose strings of ``length`` bytes have their
    smallest anchor in the same place.  Returns the anchor's hash, first and last start, and a hash of each piece's bytes."""
    if not text or len(text) < length:
        return (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))
    sums = hashes.sums(np.frombuffer(text, dtype=np.uint8))
    places = np.arange(len(text) - ANCHOR + 1)
    anchors = hashes.between(sums, places, places + ANCHOR)
    # The high half of the hash ranks the anchors; the place below it breaks ties to the left.
    low = np.uint64(0xFFFFFFFF)
    smallest = sliding_minimum(anchors & ~low | places.astype(np.uint64), length - ANCHOR + 1) & low
    first = np.flatnonzero(np.diff(smallest, prepend=low))
    last = np.append(first[1:], len(smallest)) - 1
    return anchors[smallest[first].astype(np.int64)], first, last, hashes.between(sums, first, last + length)


def _distinct_pieces(anchor: np.ndarray, first: np.ndarray, last: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per different piece of a text, with the times it occurs, so that a text
    repeating a phrase a thousand times brings it once.  What the text itself repeats is
    added as ranges of starts with 0 times."""
    _, index, inverse, times = np.unique(piece, return_index=True, return_inverse=True, return_counts=True)
    if len(index) == len(piece):
        return anchor, first, last, piece, np.ones(len(piece), dtype=np.int64)
    own = np.flatnonzero(times[inverse] > 1)
    begins = np.concatenate(([True], first[own][1:] != last[own][:-1] + 1))
    ranges = first[own][begins], last[own][np.append(begins[1:], True)]
    none = np.zeros(len(ranges[0]), dtype=np.int64)
    return (np.append(anchor[index], piece[own][begins]), np.append(first[index], ranges[0]), np.append(last[index], ranges[1]),
            np.append(piece[index], piece[own][begins]), np.append(times, none))


def matching_statistics(codes: np.ndarray, ends: np.ndarray, least: int = 1) -> np.ndarray:
    """Longest match of every position with any other position; what is under ``least`` may come out shorter.

    ``codes`` are the bytes of all passages; ``ends`` says for each position where its passage ends."""
    n = len(codes)
    at = np.arange(n)
    order = _suffix_order(codes, ends)
    before = np.where((at == 0) | (np.roll(ends, 1) == at), -1 - at, np.roll(codes, 1))[order]
    hashes = RunningHash()
    sums = hashes.sums(codes)
    longest = np.zeros(n, dtype=np.int64)
    new_run = before[1:] != before[:-1]
    # The lower neighbour's samples lie at the heads of runs, the upper neighbour's at their tails.
    for own, other in ((order[1:], order[:-1]), (order[:-1], order[1:])):
        head, tail = own[new_run], other[new_run]
        most = np.minimum(ends[head] - head, ends[tail] - tail)
        enough = np.flatnonzero(most >= least)
        a, b = head[enough], tail[enough]
        enough = enough[hashes.between(sums, a, a + least) == hashes.between(sums, b, b + least)]
        head, tail, most = head[enough], tail[enough], most[enough]
        length = np.full(len(head), least)
        for width in (1 << np.arange(int(most.max(initial=1)).bit_length() - 1, -1, -1)).tolist():
            longer = np.flatnonzero(length + width <= most)
            a, b = head[longer] + length[longer], tail[longer] + length[longer]
            same = hashes.between(sums, a, a + width) == hashes.between(sums, b, b + width)
            length[longer[same]] += width
        samples = at.copy()
        samples[head] += length
        longest = np.maximum(longest, np.maximum.accumulate(samples) - at)
    return longest


def _suffix_order(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in the order of the passages' rests; equal rests in text order."""
    n, width = len(codes), 7
    left = ends - np.arange(n)
    key = np.zeros(n, dtype=np.int64)
    for i in range(min(width, n)):
        shifted = np.zeros(n, dtype=np.int64)
        shifted[:n - i] = codes[i:].astype(np.int64) + 1
        key = key * 257 + np.where(left > i, shifted, 0)
    order = np.argsort(key)
    ranked = key[order]
    # A rank is the first place of its group of equals.
    heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    places = np.flatnonzero(np.repeat(np.diff(np.append(heads, n)) > 1, np.diff(np.append(heads, n))))
    while len(places):
        # Only groups that still hold several positions are sorted further.
        positions = order[places]
        inside = left[positions] > width
        pair = rank[positions] * (2 * n) + np.where(inside, rank[np.minimum(positions + width, n - 1)] + n, positions)
        by = np.argsort(pair, kind="stable")
        positions, pair = positions[by], pair[by]
        order[places] = positions
        heads = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        sizes = np.diff(np.append(heads, len(places)))
        rank[positions] = np.repeat(places[heads], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merged stretches covered by strings of ``length`` bytes at sorted ``starts``."""
    breaks = np.flatnonzero(np.diff(starts) > length)
    return starts[np.concatenate(([0], breaks + 1))], starts[np.concatenate((breaks, [len(starts) - 1]))] + length


def _index_blocks(length: int):
    """Repeated stretches of the passages in each partition, which is one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, firsts, parts = [], [], []
        for batch in batches:
            for doc, first, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Pieces come by document and place; those that overlap form one passage.
                overlap = firsts[-1] + len(parts[-1]) - first if docs and docs[-1] == doc else -1
                if overlap >= 0:
                    parts[-1] += piece[overlap:]
                else:
                    docs.append(doc)
                    firsts.append(first)
                    parts.append(bytearray(piece))
        if not parts:
            return
        sizes = np.array([len(p) for p in parts])
        bounds = np.cumsum(sizes)
        matches = matching_statistics(np.frombuffer(b"".join(parts), dtype=np.uint8), np.repeat(bounds, sizes), length)
        out = []
        for doc, first, begin, end in zip(docs, firsts, (bounds - sizes).tolist(), bounds.tolist(), strict=True):
            starts = np.flatnonzero(matches[begin:end] >= length)
            if len(starts):
                out += [(doc, a + first, b + first) for a, b in zip(*(x.tolist() for x in _spans(starts, length)), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                                         names=["doc", "start", "end"])
    return run


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc`` (a hash of id and text), ``start`` and ``end`` of stretches covered by strings of
    ``length`` bytes that start anywhere else too.  Stretches of a document may overlap."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text")

    def cut():
        hashes = RunningHash()

        def scan(part):
            cuts = [_distinct_pieces(*pieces_of(hashes, t, length)) for t in part]
            return [[c[i].view(np.int64) for c in cuts] for i in range(5)]
        return scan

    names = ["anchor", "first", "last", "piece", "times"]
    pieces = scan_texts(texts, cut, "anchor array<long>, first array<int>, last array<int>, piece array<long>, times array<int>", keep=["doc"])
    pieces = pieces.select("doc", F.inline(F.arrays_zip(*names)))
    shared = pieces.groupBy("anchor").agg(F.sum("times").alias("n")).where(F.col("n") > 1)
    suspects = cut_lineage(pieces.join(shared, "anchor", "left").where(F.col("n").isNotNull() | (F.col("times") == 0)).drop("n"))
    kinds = (suspects.where(F.col("times") > 0).groupBy("anchor", "piece")
             .agg(F.sum("times").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one")))
    kinds = cut_lineage(kinds)
    copied = suspects.join(kinds.where(F.col("n") > 1).select("anchor", "piece"), ["anchor", "piece"])
    settled = (copied.select("doc", "first", "last").unionByName(suspects.where(F.col("times") == 0).select("doc", "first", "last"))
               .select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("end")))

    surroundings = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > 1)
    open_pieces = (kinds.join(surroundings, "anchor").select("one.*", "anchor", (F.col("kinds") > CROWDED).alias("crowded"))
                   .groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("wanted")))
    with_text = packed(texts).join(open_pieces, "doc")
    cut_out = cut_lineage(with_text.mapInArrow(_cut_pieces(length), "doc long, anchor long, first int, crowded boolean, text binary"))
    size = cut_out.where(~F.col("crowded")).agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = (cut_out.where(~F.col("crowded")).repartition(max(1, math.ceil(size / BLOCK_BYTES)), "anchor")
              .select("doc", "first", "text").sortWithinPartitions("doc", "first"))
    indexed = blocks.mapInArrow(_index_blocks(length), "doc long, start int, end int")

    strings = cut_out.where("crowded").mapInArrow(_string_hashes(length), "doc long, start int, string long")
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("string")
    compared = strings.join(often, "string").select("doc", "start", (F.col("start") + length).alias("end"))
    return settled.unionByName(indexed).unionByName(compared)


def packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for a shuffle, with their size in bytes."""
    return scan_texts(texts, lambda: lambda part: [[len(t or b"") for t in part], [pa.compress(t or b"", "zstd", asbytes=True) for t in part]],
                      "n_bytes long, packed binary", keep=[c for c in texts.columns if c != "text"])


def _cut_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, size, data, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "n_bytes", "packed", "wanted")), strict=True):
                text = pa.decompress(data, size, "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc] * len(wanted)), pa.array([w["anchor"] for w in wanted]), pa.array([w["first"] for w in wanted], pa.int32()),
                    pa.array([w["crowded"] for w in wanted]), pa.array([text[w["first"]:w["last"] + length] for w in wanted])],
                    names=["doc", "anchor", "first", "crowded", "text"])
    return run


def _string_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RunningHash()
        for batch in batches:
            for doc, first, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "first", "text")), strict=True):
                starts = np.arange(len(text) - length + 1)
                found = hashes.between(hashes.sums(np.frombuffer(text, dtype=np.uint8)), starts, starts + length)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), doc)), pa.array((starts + first).astype(np.int32)),
                                                  pa.array(found.view(np.int64))], names=["doc", "start", "string"])
    return run


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.  Null
    is an empty text.  Rows equal in id and text are one document."""
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    spans = (repeated_spans(docs, length).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    marked = packed(texts).join(spans, "doc", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, data, found in zip(*(batch.column(c).to_pylist() for c in ("n_bytes", "packed", "spans")), strict=True):
                text, kept, end, n = pa.decompress(data, size, "zstd", asbytes=True), [], 0, 0
                for span in found or ():
                    if span["start"] > end or not n:
                        kept.append(text[end:span["start"]])
                        n += 1
                    end = max(end, span["end"])
                kept.append(text[end:])
                rest = b"".join(kept)
                rows.append((size, size - len(rest), n, rest))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array([r[i] for r in rows], t) for i, t in
                                                                       enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere, as counts and a digest."""
    rest = remove_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
