"""Finding secrets in text: fixed rules, and a tagger for what the rules miss.

The rules know assignments to telling names, access keys and long hexadecimal strings.
What they find in a sample of documents teaches a linear-chain conditional random field.  It tags every token as
the beginning of a secret, inside one, or outside, from the token's shape,
the signs around it, its neighbouring words, and how much the file looks like code.  A sample is also
learnt from with its words hidden, so that shape alone can tell.

The most probable tags are found by the Viterbi algorithm.  Most tokens are
outside whatever their neighbours are; that follows from bounds on the
weights, and only the runs between such tokens are decoded.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.tables import corpus_table, scan_texts

#: Rules by kind, in the order in which spans that start together are listed.  The first is matched
#: in lower-cased text.  Each goes with the group that must have a least length.
RULES = {
    "assign": (re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(rb"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*RULES, "tagged")

#: Documents from which the tagger learns, picked by a hash of their text, and windows of tokens taken from them,
#: with and without a secret, at most.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WINDOWS = {True: 500, False: 2_000}
#: Tokens on each side of the middle of a window.
SIDE = 10
#: A neighbouring word has a weight of its own if it occurs in so many windows.
LEAST_WINDOWS = 5
STEPS, STEP_SIZE, PENALTY = 150, 0.1, 1e-4

OUTSIDE, BEGIN, INSIDE = range(3)


def _byte_table(*groups: bytes, rest: int = 0) -> np.ndarray:
    table = np.full(256, rest, dtype=np.uint8)
    for bit, members in enumerate(groups):
        table[list(members)] = 1 << bit
    return table


#: Bits of the bytes of tokens (hexadecimal and other lower-case letters, upper-case letters, digits, beyond
#: ASCII) and of the bytes between them (assignment, quote, space, line end, joint of longer strings, other).
TOKEN_BITS = _byte_table(b"abcdef", b"ghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)))
GAP_BITS = _byte_table(b"=:", b"\"'`", b" \t", b"\n\r", b"+/_.-", rest=32)
GAP_BITS[TOKEN_BITS > 0] = 0
CODE_BYTES = _byte_table(b"={}()[];<>_$") > 0
#: Columns of a token's features and how many values each has: kinds of characters by length, changes of kind by
#: length, signs before, signs after, file.
SIZES = (32 * 8, 8 * 8, 64, 64, 9)
OFFSETS = np.cumsum((0, *SIZES))
LENGTH_STEPS, CHANGE_STEPS = (4, 8, 12, 16, 20, 32, 40), (1, 2, 3, 4, 6, 8, 12)
#: Two tokens before and after every text, so that texts never see each other.
EDGE = b"\n0 0\n"


class Tokens:
    """The tokens of several texts with their features, computed for all at once."""

    def __init__(self, texts: list[bytes]):
        self.raw = EDGE + b"".join(t + EDGE for t in texts)
        codes = np.frombuffer(self.raw, dtype=np.uint8)
        kinds = TOKEN_BITS[codes]
        held = np.concatenate(([0], (kinds > 0).view(np.int8), [0]))
        edges = np.flatnonzero(np.diff(held))
        self.starts, self.ends = edges[::2], edges[1::2]
        # A token and the gap after it alternate, so one pass gathers both.
        bits = np.bitwise_or.reduceat(kinds | (GAP_BITS[codes]), edges)
        # Letters of a hexadecimal string and others are one kind when changes are counted.
        plain = np.where(kinds == 2, 1, kinds)
        changes = np.add.reduceat(np.concatenate(([0], plain[1:] != plain[:-1])), edges)[::2] - 1
        length = np.digitize(self.ends - self.starts, LENGTH_STEPS)
        self.places = np.cumsum([len(EDGE)] + [len(t) + len(EDGE) for t in texts])
        self.text_of = np.searchsorted(self.places, self.starts, side="right") - 1
        self.at_edge = self.starts >= self.places[self.text_of] + np.array([*map(len, texts), 0])[self.text_of]
        self.at_edge[:2] = True
        after = bits[1::2]
        self.features = np.stack([bits[::2].astype(np.int64) * 8 + length, np.digitize(changes, CHANGE_STEPS) * 8 + length,
                                  np.concatenate(([8], after[:-1])), after, np.array([*map(_file_kind, texts), 0])[self.text_of]], axis=1) + OFFSETS[:-1]

    def word(self, i: int) -> bytes:
        return self.raw[self.starts[i]:self.ends[i]].lower()


def _file_kind(text: bytes) -> int:
    """How much a text looks like code: by its signs, and by its lines."""
    codes = np.frombuffer(text, dtype=np.uint8)
    signs = np.count_nonzero(CODE_BYTES[codes]) / max(1, len(text))
    return int(np.digitize(signs, (0.005, 0.03)) * 3 + np.digitize(text.count(b"\n") / max(1, len(text)), (0.005, 0.02)))


def rule_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """What the rules find, as (start, rank of the kind, end, start of the secret itself), in bytes and in order."""
    spans = []
    for rank, (pattern, group, least) in enumerate(RULES.values()):
        spans += [(m.start(), rank, m.end(), m.start(group)) for m in pattern.finditer(text if rank else text.lower())
                  if m.end(group) - m.start(group) >= least]
    return sorted(spans)


@dataclass(frozen=True)
class SecretTagger:
    """Weights of a conditional random field in which only secret tags score.

    ``shared`` scores a feature for both secret tags and ``signs`` the signs before a token for each of them;
    ``steps`` scores a tag after another one."""

    shared: np.ndarray
    signs: np.ndarray
    steps: np.ndarray
    words: tuple[dict[bytes, float], ...]
    bias: float

    def spans(self, tokens: Tokens) -> list[tuple[int, int]]:
        """First and last token of every secret."""
        signs = self.signs[tokens.features[:, 2] - OFFSETS[2]]
        score = self.shared[tokens.features].sum(axis=1) + self.bias
        # A secret tag that becomes outside loses its score and at most this much by its neighbours.
        s = self.steps
        turn = max(s[a, b] + s[b, c] - s[a, OUTSIDE] - s[OUTSIDE, BEGIN if c else OUTSIDE]
                   for a in range(3) for b in (BEGIN, INSIDE) for c in range(3) if s[a, b] > -np.inf)
        slack = turn + max(0.0, float((self.signs[:, 1] - self.signs[:, 0]).max()))
        best = score + signs.max(axis=1) + slack
        open_ = np.flatnonzero((best + sum(max(0.0, *w.values()) if w else 0.0 for w in self.words) >= 0) & ~tokens.at_edge)
        for i in open_:
            gain = sum(w.get(tokens.word(i + d), 0.0) for w, d in zip(self.words, NEIGHBOURS, strict=True))
            score[i] += gain
            best[i] += gain
        open_ = open_[best[open_] >= 0]
        found = []
        for run in np.split(open_, np.flatnonzero(np.diff(open_) != 1) + 1):
            if len(run):
                found += self._decode(run[0], score[run, None] + signs[run])
        return found

    def _decode(self, first: int, scores: np.ndarray) -> list[tuple[int, int]]:
        """Secrets on the best path through a run of tokens with outside tokens on both sides."""
        steps = self.steps.tolist()
        path, back = steps[OUTSIDE], []
        for n, (begin, inside) in enumerate(scores.tolist()):
            if n:
                choice = [max(range(3), key=lambda a: path[a] + steps[a][b]) for b in range(3)]
                back.append(choice)
                path = [path[a] + steps[a][b] for b, a in enumerate(choice)]
            path = [path[0], path[1] + begin, path[2] + inside]
        tags = [max(range(3), key=lambda a: path[a] + steps[a][OUTSIDE])]
        for choice in reversed(back):
            tags.append(choice[tags[-1]])
        found: list[tuple[int, int]] = []
        for i, tag in enumerate(reversed(tags), first):
            if tag == BEGIN:
                found.append((i, i))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], i)
        return found


#: Places of the neighbouring words, from the token.
NEIGHBOURS = (-2, -1, 1)


def _windows(text: bytes | None) -> list[dict]:
    """Windows around what the rules find in a text, around its longest mixed token and around one in the middle.

    A run of digits may be any number, so windows with one teach nothing."""
    tokens = Tokens([text or b""])
    count = len(tokens.starts)
    tags = np.zeros(count, dtype=np.int8)
    unclear = np.zeros(count, dtype=bool)
    middles = []
    for _, _, end, start in rule_spans(text or b""):
        part = slice(*np.searchsorted(tokens.starts, [start + len(EDGE), end + len(EDGE)]))
        if part.start < part.stop:
            tags[part] = INSIDE
            tags[part.start] = BEGIN
            unclear[part] = (text or b"")[start:end].isdigit()
            middles.append(part.start)
    inner = np.flatnonzero(~tokens.at_edge & (tags == OUTSIDE))
    if len(inner):
        mixed = (tokens.features[inner, 1] // 8 > OFFSETS[1] // 8) * (tokens.ends - tokens.starts)[inner]
        middles += [inner[len(inner) // 2], inner[int(np.argmax(mixed))]]
    rows = []
    for middle in middles:
        at = np.clip(np.arange(middle - SIDE, middle + SIDE + 1), 0, count - 1)
        if not unclear[at].any():
            words = [[tokens.word(min(max(i + d, 0), count - 1)) for d in NEIGHBOURS] for i in at]
            rows.append({"secret": bool(tags[at].any()), "features": tokens.features[at].astype(np.int32).tobytes(),
                         "tags": tags[at].tobytes(), "words": [w for row in words for w in row]})
    return rows


def fit_tagger(docs: DataFrame) -> SecretTagger:
    """Learn a tagger from what the rules find in a sample of ``docs`` (``text``).
    Where they find nothing, the tagger tags nothing."""
    total = docs.count()
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.lit(SAMPLE_DOCUMENTS / max(1, total) * (1 << 40)))
    window = "array<struct<secret: boolean, features: binary, tags: binary, words: array<binary>>>"
    place = F.row_number().over(Window.partitionBy("secret").orderBy(F.xxhash64("features", "words"), "features", "tags"))
    rows = (scan_texts(picked.select("text"), lambda: lambda texts: [[_windows(t) for t in texts]], f"windows {window}", keep=[])
            .select(F.inline("windows")).withColumn("place", place)
            .where(F.col("place") <= F.when(F.col("secret"), SAMPLE_WINDOWS[True]).otherwise(SAMPLE_WINDOWS[False]))
            .orderBy("secret", "place").collect())
    tags = np.array([np.frombuffer(r["tags"], dtype=np.int8) for r in rows], dtype=np.int64).reshape(-1, 2 * SIDE + 1)
    if not tags.any():
        return SecretTagger(np.zeros(OFFSETS[-1]), np.zeros((64, 2)), np.zeros((3, 3)), ({},) * len(NEIGHBOURS), -1e9)
    features = np.stack([np.frombuffer(r["features"], dtype=np.int32).reshape(-1, len(SIZES)) for r in rows])
    words = np.array([[bytes(w) for w in r["words"]] for r in rows], dtype=object).reshape(*tags.shape, len(NEIGHBOURS))
    return _fit(features, words, tags)


def _fit(features: np.ndarray, words: np.ndarray, tags: np.ndarray) -> SecretTagger:
    """Maximum likelihood with a square penalty, by Adam steps over all windows."""
    bias, none = OFFSETS[-1], OFFSETS[-1] + 1  # Words without a weight of their own share one that stays 0.
    ids, size = [], none + 1
    for column in range(words.shape[2]):
        seen = Counter(w for row in words[:, :, column] for w in set(row))
        ids.append({w: size + i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= LEAST_WINDOWS))})
        size += len(ids[-1])
    known = np.stack([np.vectorize(lambda w, i=i: i.get(w, none), otypes=[int])(words[:, :, c]) for c, i in enumerate(ids)], axis=2)
    hidden = np.full_like(known, none)
    columns = np.concatenate([np.concatenate([features, k, np.full_like(k[:, :, :1], bias)], axis=2) for k in (known, hidden)])
    tags = np.concatenate([tags, tags])
    signs = columns[:, :, 2] - OFFSETS[2]
    n, length = tags.shape
    sign_of = size + 2 * signs
    size += 2 * 64
    step_of = size + np.arange(9).reshape(3, 3)
    weights, first, second = (np.zeros(size + 9) for _ in range(3))
    before = np.concatenate([np.zeros((n, 1), dtype=np.int64), tags[:, :-1]], axis=1)
    gold = (np.bincount(columns[tags > 0].ravel(), minlength=size + 9)
            + np.bincount((sign_of + tags - 1)[tags > 0], minlength=size + 9) + np.bincount(step_of[before, tags].ravel(), minlength=size + 9))
    impossible = np.zeros((3, 3))
    impossible[OUTSIDE, INSIDE] = -np.inf
    for step in range(1, STEPS + 1):
        shared = weights[columns].sum(axis=2)
        scores = np.stack([np.zeros_like(shared), shared + weights[sign_of], shared + weights[sign_of + 1]], axis=2)
        steps = np.exp(weights[step_of] + impossible)
        # Forward and backward sums, scaled to one at every token.
        top = scores.max(axis=2, keepdims=True)
        local = np.exp(scores - top)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        state = np.eye(3)[np.zeros(n, dtype=int)]
        scale = np.empty((n, length, 1))
        for t in range(length):
            state = (state @ steps) * local[:, t]
            scale[:, t] = state.sum(axis=1, keepdims=True)
            state = state / scale[:, t]
            ahead[:, t] = state
        for t in range(length - 2, -1, -1):
            behind[:, t] = (local[:, t + 1] * behind[:, t + 1]) @ steps.T / scale[:, t + 1]
        share = ahead * behind
        secret = share[:, :, 1] + share[:, :, 2]
        previous = np.concatenate([np.broadcast_to([1.0, 0, 0], (n, 1, 3)), ahead[:, :-1]], axis=1)
        moves = np.einsum("nta,ntb->ab", previous, local * behind / scale) * steps
        expected = (np.bincount(columns.ravel(), np.repeat(secret.ravel(), columns.shape[2]), minlength=size + 9)
                    + np.bincount(sign_of.ravel(), share[:, :, 1].ravel(), minlength=size + 9)
                    + np.bincount(sign_of.ravel() + 1, share[:, :, 2].ravel(), minlength=size + 9))
        expected[step_of] += moves
        expected[none] = gold[none]
        slope = (gold - expected) / n - PENALTY * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights += STEP_SIZE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return SecretTagger(weights[:bias], weights[size - 128:size].reshape(64, 2), weights[step_of] + impossible,
                        tuple({w: float(weights[i]) for w, i in known.items()} for known in ids), float(weights[bias]))


def find_secrets(docs: DataFrame, tagger: SecretTagger, keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets`` to ``docs``: spans of the text as (``kind``, ``start``, ``end``), in code points, ends exclusive,
    ordered by start and kind.

    Spans of one rule never overlap.  Spans of kind ``tagged`` come from the tagger and overlap no
    rule's span.  Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make_scan():
        fitted = shared.value

        def scan(texts):
            texts = [t or b"" for t in texts]
            spans = [[s[:3] for s in rule_spans(t)] for t in texts]
            tokens = Tokens(texts)
            tagged: dict[int, list] = {}
            for first, last in fitted.spans(tokens):
                text = int(tokens.text_of[first])
                tagged.setdefault(text, []).append((int(tokens.starts[first] - tokens.places[text]), len(RULES), int(tokens.ends[last] - tokens.places[text])))
            for text, found in tagged.items():
                spans[text] = sorted(spans[text] + _apart(found, spans[text]))
            return [[_in_characters(t, s) for t, s in zip(texts, spans, strict=True)]]
        return scan

    return scan_texts(docs, make_scan, "secrets array<struct<kind: string, start: int, end: int>>", keep)


def _apart(found: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of ``found`` that overlap none of ``taken``, both in order of their starts."""
    starts = [s for s, _, _ in taken]
    reach = np.maximum.accumulate([0] + [e for _, _, e in taken])
    return [s for s in found if reach[np.searchsorted(starts, s[2])] <= s[0]]


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[dict]:
    if not spans:
        return []
    # Bytes that continue a character do not count.
    place = None if text.isascii() else np.concatenate(([0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)))
    return [{"kind": KINDS[rank], "start": s if place is None else place[s], "end": e if place is None else place[e]} for s, rank, e in spans]


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each rule, a digest of the rules' spans, and all spans."""
    docs = corpus_table(spark, data_dir, "documents")
    found = find_secrets(docs, fit_tagger(docs), keep=["doc_id"])
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    ruled = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in RULES],
                        F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
