"""Message-log reports and status deduplication against pandas versions.

Parsed messages come from the Spark parser; lag reports are recomputed from
them in pandas.  Deduplication is checked against its law: one row per
distinct id, holding a copy with the largest author counter.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from postlens.plans import log, posts


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(str(_norm(v)) for v in r) for r in df[columns].itertuples(index=False))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    m = log.parse_messages(spark, d).toPandas()
    m["lag_seconds"] = (m["timestamp"] - m["date"]).dt.total_seconds()
    return d, m


def test_late_messages(spark, parsed):
    d, m = parsed
    want = m[m["date"].notna() & (m["lag_seconds"] > 3600)]
    got = log.late_messages(spark, d).toPandas()
    cols = ["topic", "partition", "offset", "post_id", "date", "timestamp", "lag_seconds"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_message_lag_report(spark, parsed):
    d, m = parsed
    m = m.assign(hour=m["timestamp"].dt.floor("h"), dated=m["date"].notna().astype(int),
                 late=(m["date"].notna() & (m["lag_seconds"] > 3600)).astype(int))
    want = (m.groupby(["partition", "hour"])
            .agg(messages=("offset", "size"), dated=("dated", "sum"), mean_lag=("lag_seconds", "mean"),
                 max_lag=("lag_seconds", "max"), late=("late", "sum"))
            .reset_index())
    got = log.message_lag_report(spark, d).toPandas()
    cols = ["partition", "hour", "messages", "dated", "mean_lag", "max_lag", "late"]
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(want, cols)


def test_dedup_statuses_law(spark, data_root):
    d = os.path.join(data_root, "odd")
    raw = posts.flatten_statuses(spark, d).toPandas()
    got = posts.dedup_statuses(spark, d).toPandas()
    assert len(got) == raw["id"].nunique()
    assert got["id"].is_unique
    top = raw.groupby("id")["favourites_count"].max()
    counters = got["user"].map(lambda u: u["favourites_count"] if u is not None else None)
    for i, c in zip(got["id"], counters):
        expected = top[i]
        if pd.isna(expected):
            assert c is None or pd.isna(c)
        else:
            assert c == expected


def test_dedup_statuses_same_under_any_partitioning(spark, data_root):
    d = os.path.join(data_root, "odd")
    runs = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            runs.append(sorted(map(str, posts.dedup_statuses(spark, d).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]
