"""Text operators against brute-force versions over small and odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import decontaminate, html, lines, mixing, neardup, repeats, urls


def _texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_mix_meets_targets(spark, request, name):
    folder = request.getfixturevalue(name)
    texts, rows = _texts(spark, folder), mixing.mixed_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_target = defaultdict(list)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert r.taken <= 2 * r["size"]
        by_target[r.source_size, r.target].append(r)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for (size, target), members in by_target.items():
        assert target <= 2 * size
        assert abs(sum(r.taken for r in members) - target) <= max(r["size"] for r in members)


def test_shares_are_dealt_by_weight(spark):
    docs = spark.createDataFrame([(i, "w " * 10, s) for i, s in enumerate(["a"] * 10 + ["b"] * 40 + [None] * 50)],
                                 "doc_id long, text string, source string")
    targets = {r.source: r.target for r in mixing.mix_sources(docs, mixing.rotating_weights(docs)).select("source", "target").distinct().collect()}
    # 1500 words by 3:1:2; "a" stops at 200, and the other 1300 go to the rest by 1:2.
    assert targets == {"a": 200.0, "b": pytest.approx(1300 / 3), None: pytest.approx(2600 / 3)}


@pytest.mark.parametrize("window", [3, 10])
def test_leaks_match_every_window(spark, window):
    rng = random.Random(1)
    text = lambda sizes: " ".join(rng.choice("abcde") for _ in range(rng.choice(sizes)))
    items = [(i, text([5, 9, 10, 14, 30])) for i in range(20)] + [(90, ""), (91, None)]
    docs = [(i, text([0, 3, 9, 50, 300])) for i in range(60)] + [(99, None)]
    windows = defaultdict(set)
    for item, t in items:
        w = _words(t or "")
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), window)
    for r in found.withColumn("n", decontaminate.leaked_words(F.col("leaks"))).collect():
        w = _words(r.text or "")
        hit, names = np.zeros(len(w), bool), set()
        for size in set(map(len, windows)):
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit[i:i + size] = True
                    names |= windows[tuple(w[i:i + size])]
        assert (r.n_words, r.n, r.leaked_items) == (len(w), hit.sum(), sorted(names))


def test_large_benchmark_is_matched_in_passes(spark, small_dir, monkeypatch):
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    once = sorted(decontaminate.document_leaks(spark, small_dir).select(columns).collect())
    monkeypatch.setattr(decontaminate, "PASS_CHARACTERS", 3000)
    assert sorted(decontaminate.document_leaks(spark, small_dir).select(columns).collect()) == once


def test_leaks_are_cut_and_clean_rows_stay(spark, odd_documents):
    leak = "one two three four five six seven eight nine ten eleven"
    dirty = spark.createDataFrame([(50, f"Before it, {leak.upper()}! after it all came more and more and more words", "a", "x", .1, 1, "l"),
                                   (51, leak, "a", "x", .1, 1, "l")], odd_documents.schema)
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    left = decontaminate.cut_leaks(odd_documents.unionByName(dirty), benchmark)
    assert left.columns == odd_documents.columns
    rows = {str(r) for r in left.where("doc_id is null or doc_id < 50").collect()}
    assert rows == {str(r) for r in odd_documents.collect()}
    assert [r.text for r in left.where("doc_id >= 50").collect()] == ["Before it, ! after it all came more and more and more words"]


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_near_duplicate_classes(spark, request, name):
    folder = request.getfixturevalue(name)
    sets, parent = {}, {}
    for doc, text in _texts(spark, folder).items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        sets[doc] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
        parent[doc] = doc
    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    holders = defaultdict(list)
    for doc in sorted(sets):
        shared = Counter(other for s in sets[doc] for other in holders[s])
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[doc]) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                parent[b] = a
        for s in sets[doc]:
            holders[s].append(doc)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.document_classes(spark, folder).collect()}
    assert got == {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 50_000])
def test_large_group_of_edited_copies(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(1)
    # Made-up words: one text of 200 words, and in every copy up to 15% of them are replaced.
    edited = rng.random((2000, 200)) < rng.uniform(0, 0.15, (2000, 1))
    tokens = np.where(edited, rng.integers(1000, 10 ** 9, edited.shape), np.arange(200))
    shingles = np.lib.stride_tricks.sliding_window_view(tokens, 5, axis=1)
    # Only shingles without a replaced word are shared.
    whole = (shingles < 1000).all(axis=2).astype(np.float32)
    shared = (whole @ whole.T).astype(int)
    near = 100 * shared >= 80 * (2 * 196 - shared)
    want = np.arange(2000)
    while (want != (lower := np.where(near, want, 2000).min(axis=1).clip(max=want))).any():
        want = lower
    docs = spark.createDataFrame([(i, " ".join(map(str, row))) for i, row in enumerate(tokens.tolist())], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(want.tolist()))


def test_matching_statistics():
    rng = random.Random(2)
    for _ in range(60):
        passages = [bytes(rng.choice(b"ab") for _ in range(rng.choice([1, 2, 5, 20, 60]))) for _ in range(rng.randint(1, 6))]
        sizes = np.array([len(p) for p in passages])
        ends, text = np.repeat(np.cumsum(sizes), sizes), b"".join(passages)
        def match(i, j):
            n = 0
            while i + n < ends[i] and j + n < ends[j] and text[i + n] == text[j + n]:
                n += 1
            return n
        want = [max([match(i, j) for j in range(len(text)) if j != i], default=0) for i in range(len(text))]
        assert repeats.matching_statistics(np.frombuffer(text, dtype=np.uint8), ends).tolist() == want


@pytest.mark.parametrize("crowded", [2, 2000])
def test_repeats_are_removed_exactly(spark, odd_dir, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = {d: t.encode() for d, t in _texts(spark, odd_dir).items()}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in repeats.documents_without_repeats(spark, odd_dir).collect():
        text = texts[r.doc_id]
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("job,sql,table", [(lines.deduplicated_lines, lines.DEDUPLICATED_LINES_SQL, "documents"),
                                           (urls.page_verdicts, urls.PAGE_VERDICTS_SQL, "pages")])
@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_reference_sql(spark, request, name, job, sql, table):
    folder = request.getfixturevalue(name)
    got = job(spark, folder)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = db.execute(f"SELECT {', '.join(got.columns)} FROM ({sql})").fetchall()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_first_occurrence_of_a_line_can_stay(spark):
    docs = spark.createDataFrame([(i, f"Same line\nown {i}\n same LINE ") for i in range(12)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.drop_lines(docs, keep_first=True).collect()}
    assert left == {0: "Same line\nown 0"} | {i: f"own {i}" for i in range(1, 12)}


def test_common_lines_are_looked_up_in_parts(spark, monkeypatch):
    # Made-up texts: one line is in every document and many times in one, another in half of them.
    texts = ["all\n" * (50 if i == 3 else 1) + ("half\n" if i % 2 else "") + f"own {i}" for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for common in (1, 2, 1000):
        monkeypatch.setattr(lines, "COMMON_LINES", common)
        left = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_lines(docs, least_documents=6).collect()}
        assert left == {i: (f"own {i}", text.count("\n")) for i, text in enumerate(texts)}
        first = {r.doc_id: r.text for r in lines.drop_lines(docs, least_documents=6, keep_first=True).collect()}
        assert first == {i: {0: "all\n", 1: "half\n"}.get(i, "") + f"own {i}" for i in range(12)}


def test_cascade_is_exact_and_as_small_as_its_list(spark):
    universe = spark.range(200_000).selectExpr("concat('host', id, '/') AS key")
    listed = universe.where("hash(key) % 2000 = 0")
    cascade = urls.filter_cascade(universe, listed)
    assert universe.where(cascade(F.col("key"))).exceptAll(listed).isEmpty() and listed.where(~cascade(F.col("key"))).isEmpty()
    assert sum(len(level.words) for level in cascade.levels) * 64 < 40 * listed.count() + 64 * urls.LEAST_WORDS * len(cascade.levels)


def test_verdicts_replace_columns_of_the_same_name(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "old", 5), (None, None, None, None)], "page_id bigint, url string, Host string, verdict int")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    judged = urls.judge_urls(pages, rules)
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, judged.drop("url").collect()), key=str) == [(1, "a.net", "/x", "net/", "block"), (None, "", "", None, "allow")]


def test_main_text():
    page = """<html><head><title>t</title><script>x = "<p>no</p>"</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, really, a lot</div><div id="content"><h2>Title</h2><div><p>First, with &lt;b&gt;
      and <a href=x>a link</a>, and more, to read<p>Second<ul><li>one<li>two</ul></div></div>
      <div class="comments"><p>I, too, have, many, commas, to, say</p></div><footer>&copy; me</footer></body></html>"""
    assert html.main_text(page) == "Title\n\nFirst, with <b> and a link, and more, to read\n\nSecond\n\none\n\ntwo"
    assert html.main_text("<article><h1>Short</h1></article><div>Some longer text, outside, of it</div>").startswith("Short")
    assert [html.main_text(p) for p in ("", "plain &amp; simple", "<", "<!-- open", "<nav>menu</nav>", "<p>a")] == ["", "plain & simple", "<", "", "", "a"]


@pytest.mark.parametrize("beside", ["<p>A short lead.</p>", "<blockquote>It was a long winter, they said, and nobody had thought that the wall would hold</blockquote>",
                                    "<section><h2>Weather</h2><p>It rained.</p></section>", "A lead without a tag."])
@pytest.mark.parametrize("wrap", ["{}", "<div>{}</div>"])
def test_prose_beside_the_longest_part_stays(beside, wrap):
    long = wrap.format("<div>" + "<p>The boats, the nets, and the old harbour wall were mended in spring.</p>" * 10 + "</div>")
    links = "<ul><li><a href='/a'>More news.</a></li><li><a href='/b'>All about boats.</a></li></ul>"
    found = html.main_text(f"<body><main>{beside}{long}{links}</main></body>")
    assert found.split("\n\n")[:-10] == [t for t in re.split("<[^>]*>", beside) if t]
    assert "More news" not in found


def test_article_text_stays_whatever_its_names():
    page = """<article><h1 id="share">Fish</h1><h2 id="social-impact">Social impact</h2><p>It fed the town.</p>
      <section class="related-work" id="comments-on-method"><p>Others counted boats.</p></section><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn>
      <annotation>x=2</annotation></math> nets.</p><div class="ad">Buy</div><div class="ad-slot_2">Now</div><div id="comments"><p>First!</p></div>
      <ul class="share-buttons"><li>Mail</li></ul><div class="post-content sidebar"><p>The end.</p></div></article>"""
    assert html.main_text(page).split("\n\n") == ["Fish", "Social impact", "It fed the town.", "Others counted boats.", "So x=2 nets.", "The end."]


def test_deep_pages_take_time_in_proportion():
    start = time.process_time()
    assert html.main_text("<div>" * 100_000 + "deep, text" + "</div></p></b>" * 100_000) == "deep, text"
    assert html.main_text("<div>a, b" * 20_000).count("a, b") == 20_000
    assert time.process_time() - start < 20


def test_long_hosts_are_judged_by_their_last_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "Example.com/de/x", "old"), (2, "http://com/de/", "old"), (3, None, "old")], "page_id int, url string, rule string")
    rules = spark.createDataFrame([("block", "example.com", "/de/"), ("block", "b.net", "/")], "verdict string, host string, path string")
    assert [(r.rule, r.verdict) for r in urls.judge_urls(pages, rules).orderBy("page_id").collect()] == [("example.com/de/", "block"), (None, "allow"), (None, "allow")]
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_odd_rows_and_empty_tables(spark, odd_documents):
    benchmark = spark.createDataFrame([(None, "a b c"), (1, None)], "item_id long, text string")
    jobs = [lambda d: mixing.mix_sources(d, mixing.rotating_weights(d)), lambda d: decontaminate.find_leaks(d, benchmark),
            lambda d: lines.drop_lines(d, least_documents=2), neardup.near_duplicates, repeats.remove_repeats]
    for job in jobs:
        assert job(odd_documents).count() == odd_documents.count()
        assert job(odd_documents.limit(0)).count() == 0
