"""Erasing accounts, against a plain walk over all tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from postlens.operators import erasure
from postlens.plans import log, store
from postlens.sources import tables
from postlens.sources.schemas import GOLD_LABEL, MESSAGE, STATUS, STORED_DOCUMENT

KEYED = ("model_scores", "sentiment_labels", "gold_labels")


def _full_text(status):
    long = status.extended_tweet and status.extended_tweet.full_text
    return status.text if long is None else long


def _removed(spark, folder, users):
    """Rows to go, by table and erased post."""
    rows = tables.statuses(spark, folder).collect()
    gone = {r.id for r in rows if r.user and r.user.id in users}
    size = -1
    while size != len(gone):
        size = len(gone)
        gone |= {r.id for r in rows if r.retweeted_status and r.retweeted_status.id in gone}
    by_text = {}
    for r in rows:
        if r.id in gone and _full_text(r) is not None:
            key = (r.created_at.replace(microsecond=0), _full_text(r))
            by_text[key] = min(by_text.get(key, r.id), r.id)
    names = {str(i): i for i in gone}
    removed = Counter(("statuses", r.id) for r in rows if r.id in gone)
    removed.update(("quoted_status", r.quoted_status.id) for r in rows if r.id not in gone and r.quoted_status and r.quoted_status.id in gone)
    for name in KEYED:
        removed.update((name, r.post_id) for r in tables.read_table(spark, folder, name).collect() if r.post_id in gone)

    def copies(source, copied):
        for post_id, date, words in copied:
            found = names.get(post_id) if post_id else by_text.get((date, words))
            if found is not None:
                removed[source, found] += 1
    copies("messages", [(r.post_id, r.date, r.tweet) for r in log.parse_messages(spark, folder).collect()])
    documents = []
    for r in tables.post_store(spark, folder).collect():
        try:
            date = datetime.strptime(r.date or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            date = None
        documents.append((r.post_id, date, r.raw_tweet))
    copies("post_store", documents)
    return removed


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_landed_tables(spark, data_root, name, monkeypatch):
    folder = os.path.join(data_root, name)
    users = (4611686018431578114, 4611686018431578115)
    want = _removed(spark, folder, users)
    # The new data folder is where the job's tables go.
    written = []
    monkeypatch.setattr(store, "job_dir", lambda *a, make=store.job_dir: written.append(make(*a)) or written[-1])
    got = {(r.source, r.post_id): r.removed for r in store.erase_authors(spark, folder, users).collect()}
    assert got == want
    assert want
    for table in ("statuses", "messages", "post_store", *KEYED):
        before, after = (tables.read_table(spark, d, table) for d in (folder, written[0]))
        assert after.schema == before.schema
        assert before.count() - after.count() == sum(n for (source, _), n in want.items() if source == table)
        assert table == "statuses" or after.exceptAll(before).isEmpty()
    assert not _removed(spark, written[0], users)


def test_reposts_at_any_depth_and_copies_without_id(spark):
    # Made-up posts: 1 is erased, 2 reposts it, 3 reposts 2, 4 quotes 3 and 5 quotes nothing.
    at = datetime(2024, 3, 4, 12)
    user = lambda i: (i, "x", 1)
    nested = lambda i: (i, "x", None)
    statuses = spark.createDataFrame([
        (1, at, "en", "cut", ("whole",), user(7), None, None), (2, at, "en", "b", None, user(8), nested(1), None),
        (3, at, "en", "whole", None, user(9), nested(2), None), (4, at, "en", "d", None, user(9), None, nested(3)),
        (5, at, "en", None, None, None, None, None)], STATUS)
    value = lambda s: (None, bytearray(s, "utf-8"), "t", 0, 0, at, 0)
    messages = spark.createDataFrame([
        value('{"date":"2024-03-04 12:00:00","tweet":"whole"}'), value('{"post_id":"4","date":"2024-03-04 12:00:00","tweet":"whole"}'),
        value('{"post_id":"","date":"2024-03-04 13:00:00+01:00","tweet":"b"}'), value("no json")], MESSAGE)
    documents = spark.createDataFrame([(i, p, d, t, t, "", "", "", "") for i, p, d, t in [
        ("a", "3", None, None), ("b", None, "2024-03-04 12:00:00", "cut"), ("c", "03", None, None), ("d", None, None, None)]], STORED_DOCUMENT)
    golden = spark.createDataFrame([(2, "Pos", at), (4, "Neg", at), (None, "Neg", at)], GOLD_LABEL)
    marked = erasure.erase({"statuses": statuses, "messages": messages, "post_store": documents, "gold_labels": golden}, [7])
    assert sorted(tuple(r) for r in erasure.removals(marked).collect()) == [
        ("gold_labels", 2, 1), ("messages", 1, 1), ("messages", 2, 1), ("post_store", 3, 1), ("quoted_status", 3, 1),
        ("statuses", 1, 1), ("statuses", 2, 1), ("statuses", 3, 1)]
    left = erasure.remaining(marked)
    assert sorted((r.id, r.quoted_status) for r in left["statuses"].collect()) == [(4, None), (5, None)]
    assert sorted(r._id for r in left["post_store"].collect()) == ["b", "c", "d"]
