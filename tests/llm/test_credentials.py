"""Secret spans against plain versions of the rules, and the tagger on secrets that the rules miss."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest

from postlens.llm import credentials


def _rule_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def _listed(spans):
    return ",".join(f"{['assign', 'access', 'hex'][k]}:{s}:{e}" for s, k, e in spans)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rules_match_plain_version(spark, data_root, name):
    folder = os.path.join(data_root, name)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = credentials.document_secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = _rule_spans(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in want) for kind in range(3))
        assert r.base_sha256 == hashlib.sha256(_listed(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("tagged")] == [s for s in _listed(want).split(",") if s]


def _pages(rng, n, secret):
    """Made-up prose with one made-up credential in every third text."""
    words = ["the", "harbour", "wall", "was", "mended", "2024", "in", "spring", "and", "Boats", "café", "came", "back", "10:45", "x = 3", "id 48213"]
    pages = []
    for i in range(n):
        text = rng.choices(words, k=60)
        if i % 3 == 0:
            text.insert(rng.randrange(60), secret(rng))
        pages.append(" ".join(text))
    return pages


def _key(rng, signs="abcdefghijkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ23456789", length=24):
    return "".join(rng.choices(signs, k=length))


def test_tagger_finds_secrets_that_the_rules_miss(spark):
    rng = random.Random(8)
    known = _pages(rng, 900, lambda r: f'{r.choice(["password", "api_key", "token"])} = "{_key(r)}"')
    tagger = credentials.fit_tagger(spark.createDataFrame([(t,) for t in known], "text string"))
    # Names that no rule knows, and keys in two pieces.
    fresh = _pages(rng, 600, lambda r: f'{r.choice(["credential", "Zugang", "pw"])} = "{_key(r)}{r.choice(["", "." + _key(r)])}"')
    rows = credentials.find_secrets(spark.createDataFrame(list(enumerate(fresh)), "id int, text string"), tagger).collect()
    hits = 0
    for r in rows:
        secret = re.search(r'"([^"]+)"', r.text)
        hits += [(s.kind, s.start, s.end) for s in r.secrets] == ([("tagged", *secret.span(1))] if secret else [])
    assert hits >= 0.97 * len(rows)


def test_decoding_matches_all_paths():
    """The runs that are decoded, and the tokens left out, against the best of all taggings."""
    rng = np.random.default_rng(1)
    for _ in range(60):
        steps = rng.normal(size=(3, 3))
        steps[0, 2] = -np.inf
        tagger = credentials.SecretTagger(rng.normal(size=credentials.OFFSETS[-1]), rng.normal(size=(64, 2)), steps,
                                          ({b"ab": 1.5}, {b"ab": -1.0, b"Q7": 2.0}, {b"7": 0.7}), -1.5)
        text = "".join(rng.choice(["ab", "Q7", "7", " ", "=", "-", '"'], size=14)).encode()
        tokens = credentials.Tokens([text])
        inner = np.flatnonzero(~tokens.at_edge)
        scores = {}
        for i in inner:
            words = sum(w.get(tokens.word(i + d), 0) for w, d in zip(tagger.words, credentials.NEIGHBOURS, strict=True))
            scores[i] = tagger.shared[tokens.features[i]].sum() + tagger.bias + words + tagger.signs[tokens.features[i, 2] - credentials.OFFSETS[2]]

        def total(tags, scores=scores, steps=steps):
            path = (0, *tags, 0)
            return sum(steps[a, b] for a, b in zip(path, path[1:], strict=False)) + sum(scores[i][t - 1] for i, t in zip(inner, tags, strict=True) if t)

        best = max(product(range(3), repeat=len(inner)), key=total)
        want = []
        for i, tag in zip(inner, best, strict=True):
            if tag == 1:
                want.append((i, i))
            elif tag == 2:
                want[-1] = (want[-1][0], i)
        assert tagger.spans(tokens) == want


def test_odd_texts(spark, odd_documents):
    for sample in (odd_documents, odd_documents.limit(0)):
        tagger = credentials.fit_tagger(sample)
        assert all(r.secrets == [] for r in credentials.find_secrets(odd_documents, tagger).collect())
        assert credentials.find_secrets(odd_documents.limit(0), tagger).count() == 0
    # Made-up values.  Spans count characters, and a short value uses up its match.
    texts = ["é API_KEY: 'abcdefghijkl'", "secret:token:abcdefghijklmno", "AKIAAKIA0123456789", None, "deadbeef" * 2_000]
    rows = credentials.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), tagger).orderBy("id").collect()
    assert [[tuple(s) for s in r.secrets] for r in rows] == [[("assign", 2, 24)], [], [("access", 0, 18)], [], [("hex", 0, 16_000)]]
