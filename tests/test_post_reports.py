"""Author, product, comparison and sketch reports against pandas versions.

Enriched posts and cleaned texts come from the Spark jobs; the reports built
on them are recomputed here in pandas and plain Python.  Approximate reports
are held to their stated error bounds.
"""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from postlens.functions import rules, text
from postlens.plans import brand, posts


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


def _signed(e: pd.DataFrame) -> pd.Series:
    return e["nor_predict"].where(e["label"] == "Pos", -e["nor_predict"]).where(e["label"].notna())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    e = posts.enriched_with_author(spark, d).toPandas()
    e["day"] = e["date"].dt.floor("D")
    return d, e


def test_author_sentiment_profile(spark, case):
    d, e = case
    e = e.assign(signed=_signed(e), pos=(e["label"] == "Pos").astype(float))
    per = e.groupby("user_id").agg(posts=("post_id", "size"), pos_share=("pos", "mean"),
                                   mean_signed=("signed", "mean")).reset_index()
    brands = (e.groupby(["user_id", "classify"]).size().rename("n").reset_index()
              .sort_values(["user_id", "n", "classify"], ascending=[True, False, True])
              .drop_duplicates("user_id").rename(columns={"classify": "top_brand"}))
    want = per.merge(brands[["user_id", "top_brand"]], on="user_id")
    got = brand.author_sentiment_profile(spark, d).toPandas()
    cols = ["user_id", "posts", "pos_share", "mean_signed", "top_brand"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


APPLE = re.compile(r"(?<![A-Za-z0-9])(" + "|".join(rules.APPLE_KEYWORDS) + ")", re.IGNORECASE | re.ASCII)
SAMSUNG = re.compile(r"(?<![A-Za-z0-9])samsung", re.IGNORECASE | re.ASCII)


def test_cross_brand_posts(spark, case):
    d, e = case
    both = e["raw_tweet"].map(lambda t: t is not None and bool(APPLE.search(t)) and bool(SAMSUNG.search(t)))
    c = e[both].assign(signed=_signed(e[both]))
    want = c.groupby("day").agg(posts=("post_id", "size"), mean_signed=("signed", "mean")).reset_index()
    got = brand.cross_brand_posts(spark, d).toPandas()
    cols = ["day", "posts", "mean_signed"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def _products(cleaned: str | None) -> list[str]:
    if cleaned is None:
        return []
    return sorted({t for t in rules.PRODUCT_TERMS if cleaned.startswith(t) or (" " + t) in cleaned})


def test_product_mentions_daily(spark, case):
    d, e = case
    p = e.assign(product=e["tweet"].map(_products)).explode("product").dropna(subset=["product"])
    want = p.groupby(["day", "product"]).size().rename("posts").reset_index()
    got = brand.product_mentions_daily(spark, d).toPandas()
    cols = ["day", "product", "posts"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_heavy_hitter_terms_within_bounds(spark, case):
    d, e = case
    n = len(e)
    counts = e["Wordcloud"].map(lambda a: sorted(set(a)) if a is not None else []).explode().dropna().value_counts()
    got = {r["term"]: r["posts_estimate"] for r in brand.heavy_hitter_terms(spark, d).collect()}
    for term, c in counts.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts.get(term, 0)) <= 0.001 * n


def test_approx_distinct_authors_within_five_percent(spark, case):
    d, e = case
    exact = e.groupby(["classify", "day"]).agg(posts=("post_id", "size"), authors=("user_id", "nunique"))
    got = brand.approx_distinct_authors_per_brand(spark, d).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples(index=False):
        x = exact.loc[(r.brand, pd.Timestamp(r.day))]
        assert r.posts == x["posts"]
        assert abs(r.authors - x["authors"]) <= 0.05 * x["authors"]
