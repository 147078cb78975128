"""Sentiment by language, the gap between brands and reactions to quoted posts, against plain versions over landed statuses."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.functions import brands, text
from postlens.operators import enrich, statuses
from postlens.plans import brand
from postlens.plans.posts import load_lexicon
from postlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    """Every status row with what the row-level rules say about it, and the hits of any text."""
    folder = os.path.join(data_root, request.param)
    landed, lex = tables.statuses(spark, folder), load_lexicon(spark, folder)
    quoted = F.coalesce("quoted_status.extended_tweet.full_text", "quoted_status.text", F.lit(""))
    rows = landed.select("id", "created_at", "lang", F.col("user.id").alias("user"), text.full_text().alias("words"), brands.classify_brand(text.full_text()).alias("brand"),
                         brands.is_english("lang").alias("english"), brands.matches_tracked_phrase(text.full_text()).alias("tracked"),
                         F.col("quoted_status.id").alias("quoted_id"), quoted.alias("quoted")).collect()
    texts = landed.select(text.full_text().alias("t")).union(landed.select(quoted)).distinct()
    hits = {r.t: (r.pos_hits, r.neg_hits, r.label, r.nor_predict) for r in enrich.lexicon_sentiment(texts, F.col("t"), lex, ["t"]).collect()}
    return folder, rows, hits


def _signed(hit):
    return hit[3] if hit[2] == "Pos" else -hit[3]


def _first(rows, last):
    best = {}
    for r in rows:
        order = (r.created_at, r.words, last(r) is None, last(r) or 0)
        if r.id not in best or order < best[r.id][0]:
            best[r.id] = order, r
    return [r for _, r in best.values()]


def test_sentiment_by_language(spark, case):
    folder, rows, hits = case
    tag = lambda r: (r.lang or "").strip(" ").lower() or "unknown"
    groups, totals = defaultdict(list), defaultdict(int)
    for r in _first([r for r in rows if r.tracked], tag):
        groups[r.created_at.date(), r.brand, tag(r)].append(hits[r.words])
        totals[r.created_at.date(), r.brand] += 1
    want = {key: (len(h), pytest.approx(len(h) / totals[key[:2]]), sum(x[2] == "Pos" for x in h), sum(x[2] == "Neg" for x in h),
                  sum(x[0] + x[1] == 0 for x in h), pytest.approx(sum(map(_signed, h)) / len(h))) for key, h in groups.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in brand.brand_sentiment_daily_by_language(spark, folder).collect()} == want


def test_sentiment_gap(spark, case):
    folder, rows, hits = case
    days = defaultdict(lambda: {"apple": [], "samsung": []})
    for r in _first([r for r in rows if r.tracked and r.english], lambda r: r.user):
        if r.brand != "other":
            days[r.created_at.date()][r.brand].append((r.user if r.user is not None else f"post {r.id}", _signed(hits[r.words])))
    want = {}
    for day, posts in days.items():
        if posts["apple"] and posts["samsung"]:
            mean = {b: sum(s for _, s in p) / len(p) for b, p in posts.items()}
            pulls = defaultdict(float)
            for b, sign in (("apple", 1), ("samsung", -1)):
                for author, s in posts[b]:
                    pulls[author] += sign * (s - mean[b]) / len(posts[b])
            margin = 1.96 * math.sqrt(sum(p * p for p in pulls.values()))
            alone = any(len({a for a, _ in p}) == 1 for p in posts.values())
            want[day] = (len(posts["apple"]), len(posts["samsung"]), pytest.approx(mean["apple"] - mean["samsung"]), None if alone else pytest.approx(margin))
    assert want
    assert {r.day: tuple(r)[1:] for r in brand.brand_sentiment_gap(spark, folder).collect()} == want


def test_quote_reactions(spark, case):
    folder, rows, hits = case

    def mood(words):
        pos, neg = (hits[words][:2] if words is not None else (0, 0))
        return "positive" if pos > neg else "negative" if neg > pos else "neutral"

    quotes, originals = {}, {}
    for r in rows:
        if r.english and r.quoted_id is not None:
            order = (r.created_at, r.words is None, r.words or "")
            key = r.quoted_id, r.id
            quotes[key] = min(quotes.get(key, (order, r.words)), (order, r.words), key=lambda q: q[0])
            originals[r.quoted_id] = min(originals.get(r.quoted_id, r.quoted), r.quoted, key=lambda t: (-len(t), t))
    moods = defaultdict(list)
    for (quoted, _), (_, words) in quotes.items():
        moods[quoted].append(mood(words))
    want = {}
    for quoted, found in moods.items():
        own, pos, neg = mood(originals[quoted]), found.count("positive"), found.count("negative")
        want[quoted] = (originals[quoted], own, len(found), pos, neg, {"positive": neg, "negative": pos, "neutral": 0}[own])
    assert {r.quoted_id: tuple(r)[1:] for r in brand.quote_reactions(spark, folder).collect()} == want
