"""Brand dashboards against pandas versions computed from the same enriched posts.

The enriched posts come from the Spark job; everything after them (daily
shares, top and trending terms, hourly sentiment, shift alerts and posting
spikes) is recomputed here row by row in pandas and compared with the jobs.
"""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from postlens.operators import sketches
from postlens.plans import brand, labels, posts


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(str(_norm(v)) for v in r) for r in df[columns].itertuples(index=False))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    e = posts.enrich_statuses(spark, d).toPandas()
    e["day"] = e["date"].dt.floor("D")
    e["hour"] = e["date"].dt.floor("h")
    e["terms"] = e["Wordcloud"].map(lambda a: sorted(set(a)) if a is not None else [])
    return d, e


def _term_posts(e: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    t = e[keys + ["post_id", "terms"]].explode("terms").dropna(subset=["terms"])
    return t.groupby(keys + ["terms"])["post_id"].nunique().rename("posts").reset_index() \
            .rename(columns={"terms": "term"})


def test_brand_share_daily(spark, case):
    d, e = case
    g = e.groupby(["day", "classify"]).size().rename("posts").reset_index()
    g["share"] = g["posts"] / g.groupby("day")["posts"].transform("sum")
    g = g.rename(columns={"classify": "brand"})
    got = brand.brand_share_daily(spark, d).toPandas()
    cols = ["day", "brand", "posts", "share"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(g, cols)


def test_top_terms_per_brand(spark, case):
    d, e = case
    t = _term_posts(e, ["classify", "day"])
    t = t.sort_values(["classify", "day", "posts", "term"], ascending=[True, True, False, True])
    t["rank"] = t.groupby(["classify", "day"]).cumcount() + 1
    t = t[t["rank"] <= 10].rename(columns={"classify": "brand"})
    got = brand.top_terms_per_brand(spark, d).toPandas()
    cols = ["brand", "day", "rank", "term", "posts"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(t, cols)


def test_trending_terms(spark, case):
    d, e = case
    t = _term_posts(e, ["day"])
    prev = t.assign(day=t["day"] + pd.Timedelta(days=1)).rename(columns={"posts": "posts_prev"})
    t = t.merge(prev, on=["day", "term"], how="left")
    t["posts_prev"] = t["posts_prev"].fillna(0).astype("int64")
    t = t[t["posts"] >= 5].copy()
    t["score"] = (t["posts"] + 1) / (t["posts_prev"] + 1)
    t = t.sort_values(["day", "score", "posts", "term"], ascending=[True, False, False, True])
    t["rank"] = t.groupby("day").cumcount() + 1
    t = t[t["rank"] <= 10]
    got = brand.trending_terms(spark, d).toPandas()
    cols = ["day", "rank", "term", "posts", "posts_prev", "score"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(t, cols)


def _hourly(e: pd.DataFrame) -> pd.DataFrame:
    signed = e["nor_predict"].where(e["label"] == "Pos", -e["nor_predict"]).where(e["label"].notna())
    h = e.assign(signed=signed, pos=(e["label"] == "Pos").astype(int), neg=(e["label"] == "Neg").astype(int))
    return (h.groupby(["classify", "hour"])
            .agg(posts=("post_id", "size"), pos_posts=("pos", "sum"), neg_posts=("neg", "sum"),
                 mean_signed=("signed", "mean"), mean_predict=("predict", "mean"))
            .reset_index().rename(columns={"classify": "brand"}))


def test_brand_sentiment_hourly(spark, case):
    d, e = case
    want = _hourly(e)
    got = brand.brand_sentiment_hourly(spark, d).toPandas()
    cols = ["brand", "hour", "posts", "pos_posts", "neg_posts", "mean_signed", "mean_predict"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_sentiment_shift_alerts(spark, case):
    d, e = case
    h = _hourly(e)
    out = []
    for r in h[h["posts"] >= 20].itertuples(index=False):
        w = h[(h["brand"] == r.brand) & (h["hour"] >= r.hour - pd.Timedelta(hours=24)) & (h["hour"] < r.hour)]
        if w["posts"].sum() < 100:
            continue
        base = w["pos_posts"].sum() / w["posts"].sum()
        share = r.pos_posts / r.posts
        if share <= base - 0.15:
            out.append((r.brand, r.hour, r.posts, share, base, base - share))
    want = pd.DataFrame(out, columns=["brand", "hour", "posts", "pos_share", "baseline", "drop"])
    got = brand.sentiment_shift_alerts(spark, d).toPandas()
    cols = list(want.columns)
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_posting_rate_spikes(spark, case):
    d, e = case
    secs = e["date"].astype("int64") // 10**9
    e = e.assign(w=(secs // 300) * 300)
    counts = e.groupby(["classify", "w"]).size()
    out = []
    for (b, w), n in counts.items():
        if n < 10:
            continue
        base = sum(counts.get((b, w - 300 * k), 0) for k in range(1, 13)) / 12
        if n >= 3 * base:
            out.append((b, pd.Timestamp(w, unit="s"), n, base))
    want = pd.DataFrame(out, columns=["brand", "window_start", "posts", "baseline"])
    got = brand.posting_rate_spikes(spark, d).toPandas()
    cols = list(want.columns)
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_sentiment_alert_drivers(spark, case):
    d, e = case
    neg = e[e["label"] == "Neg"]
    rows = []
    for a in brand.sentiment_shift_alerts(spark, d).collect():
        hour = pd.Timestamp(a.hour)
        mine = neg[neg["classify"] == a.brand]
        now = mine[mine["hour"] == hour]
        before = mine[(mine["date"] >= hour - pd.Timedelta(hours=24)) & (mine["date"] < hour)]
        for term in {t for terms in now["terms"] for t in terms}:
            held, earlier = (sum(term in terms for terms in part["terms"]) for part in (now, before))
            share, share_before = held / len(now), earlier / len(before) if len(before) else 0.0
            if share > share_before:
                rows.append((a.brand, hour, term, held, share, share_before))
    cols = ["brand", "hour", "term", "neg_posts", "share", "share_before"]
    got = brand.sentiment_alert_drivers(spark, d).toPandas()
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(pd.DataFrame(rows, columns=cols), cols)


def test_emoji_usage(spark, case):
    d, e = case
    symbols = {}
    for r in spark.read.parquet(os.path.join(d, "lexicon.parquet")).collect():
        if r.kind and r.kind.strip().lower().startswith("emo"):
            symbols.setdefault(r.kind.strip().lower(), set()).add(r.term.strip())
    found = {}
    for row in e.itertuples():
        for kind, signs in symbols.items():
            n = (sum(t in signs for t in re.split(r"[ \t\n\x0b\f\r]+", row.raw_tweet)) if kind.startswith("emoticon")
                 else sum(row.raw_tweet.count(s) for s in signs))
            if n:
                total, posts_with = found.get((row.classify, kind), (0, 0))
                found[row.classify, kind] = total + n, posts_with + 1
    assert {(r.brand, r.kind): (r.occurrences, r.posts) for r in brand.emoji_usage(spark, d).collect()} == found


def test_sample_is_fair_and_repeatable(spark, case):
    d, e = case
    drawn = sketches.stratified_sample(posts.enrich_statuses(spark, d), fraction=0.2)
    rows = sorted(tuple(r) for r in drawn.collect())
    assert rows == sorted(tuple(r) for r in drawn.repartition(5).collect())
    brands_of = dict(zip(e["post_id"], e["classify"], strict=True))
    assert len({i for i, _ in rows}) == len(rows) and all(brands_of[i] == b for i, b in rows)
    for name, n in e["classify"].value_counts().items():
        assert abs(sum(b == name for _, b in rows) - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1


def test_score_quantiles_are_within_their_error(spark, case):
    d, _ = case
    latest = labels.latest_model_scores(spark, d).toPandas().dropna(subset=["predict"])
    for r in labels.approx_score_quantiles(spark, d).collect():
        scores = latest[latest["model"] == r.model]["predict"].sort_values().to_numpy()
        assert r.n == len(scores)
        for share, value in zip((0.25, 0.5, 0.75, 0.99), (r.p25, r.p50, r.p75, r.p99), strict=True):
            assert (scores < value).mean() <= share + 1e-3 and (scores <= value).mean() >= share - 1e-3
