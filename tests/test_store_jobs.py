"""Jobs that merge, re-derive and export stored documents, by value and over repeated runs."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlens.functions import wire
from postlens.operators import store as ops
from postlens.plans import log, store
from postlens.sources import sinks, tables
from postlens.sources.schemas import MESSAGE, STORED_DOCUMENT
from postlens.sources.wordlists import Lexicon

LEXICON = Lexicon({"positive": ["great"], "negative": ["bad"], "adjective": ["great", "bad"]})


def _doc(_id, post_id, text, date="2024-03-01 00:00:00", predict="0.75", count="7"):
    return (_id, post_id, date, text, text, "apple", predict, "Pos", count)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reload_types_and_copies(spark):
    docs = spark.createDataFrame([
        _doc("b", "1", "x"), _doc("a", "1", "x"), _doc("c", "1", "x "), _doc("d", None, None, "2024-02-30 00:00:00", "0.9d", "7 "),
        _doc("e", None, None, "2024-02-30 00:00:00", "0.9d", "7 "), _doc("f", "2", "y", "2024-03-01", "1e-1", None)], STORED_DOCUMENT)
    assert [(r._id, r.date and r.date.day, r.predict, r.favourites_count) for r in ops.reload(docs).orderBy("_id").collect()] == [
        ("a", 1, 0.75, 7), ("c", 1, 0.75, 7), ("d", None, None, None), ("f", None, 0.1, None)]


def test_upsert_replaces_by_post_and_repeats_without_change(spark):
    stored = spark.createDataFrame([_doc("b", "1", "old"), _doc("a", "1", "older"), _doc("c", "2", "kept"), _doc("d", "2", "kept"),
                                    _doc("e", None, "keyless")], STORED_DOCUMENT)
    new = spark.createDataFrame([_doc("", "1", "new"), _doc("", "3", "fresh")], STORED_DOCUMENT).drop("_id")
    once = ops.upsert(stored, new)
    rows = _rows(once)
    assert [r[:4] for r in rows if r[1] != "3"] == [r[:4] for r in sorted(
        [_doc("a", "1", "new"), _doc("c", "2", "kept"), _doc("d", "2", "kept"), _doc("e", None, "keyless")], key=str)]
    (fresh,) = [r for r in rows if r[1] == "3"]
    assert len(fresh[0]) == 24 and int(fresh[0], 16) >= 0
    assert _rows(ops.upsert(once, new)) == rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_exported_documents_hold_the_enriched_values(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = {r.post_id: r for r in log.enrich_messages(spark, folder).collect()}
    got = log.export_stored_documents(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        e = want[r.post_id]
        assert (r.raw_tweet, r.tweet, r.classify, r.label) == (e.raw_tweet, e.tweet, e.classify, e.label)
        assert r.date == (e.date and e.date.strftime("%Y-%m-%d %H:%M:%S"))
        assert r.favourites_count == (None if e.favourites_count is None else str(e.favourites_count))
        assert r.predict is None if e.predict is None else float(r.predict) == pytest.approx(e.predict, rel=1e-9)


def test_backfill_touches_only_its_range_and_repeats_without_change(spark, tmp_path):
    def message(offset, hour, post_id, words):
        return (None, json.dumps({"post_id": post_id, "tweet": words}).encode(), "device_posts", 0, offset, datetime(2024, 3, 8, hour), 0)

    messages = spark.createDataFrame([message(0, 1, "1", "before"), message(1, 2, "1", "great"), message(2, 3, "2", "bad"), message(3, 4, "1", "after")], MESSAGE)
    stored = spark.createDataFrame([_doc("a", "1", "old"), _doc("b", "9", "untouched")], STORED_DOCUMENT)
    for run in range(2):
        out = str(tmp_path / str(run))
        docs = log.backfill_range(spark, messages, stored, LEXICON, "2024-03-08 02:00:00+00:00", "2024-03-08 04:00:00+00:00", out + "/d", out + "/s")
        assert sorted((r.post_id, r.raw_tweet, r.label) for r in docs.collect()) == [("1", "great", "Pos"), ("2", "bad", "Neg")]
        merged = sinks.read_written(spark, out + "/s")
        rows = _rows(merged)
        assert [(r[1], r[3]) for r in sorted(rows, key=lambda r: r[1])] == [("1", "great"), ("2", "bad"), ("9", "untouched")]
        assert not run or rows == before
        stored, before = merged, rows


def test_recleaned_documents_follow_from_their_raw_text(spark):
    docs = spark.createDataFrame([_doc("a", "1", "GREAT iPhone!!! @me"), _doc("b", None, None), _doc("c", "3", "bad &amp; bad")], STORED_DOCUMENT)
    rows = {r._id: tuple(r)[1:] for r in ops.reclean(docs, LEXICON).collect()}
    assert rows["a"][:3] == ("1", "great iphone usertag", "apple") and rows["a"][4] == "Pos"
    assert rows["b"] == (None, None, "other", None, None, None)
    assert rows["c"][:3] == ("3", "bad and bad", "other") and rows["c"][4] == "Neg"
    # Two hits against none.
    assert rows["c"][3] == pytest.approx(0.8807970779778823)


def test_merged_store_holds_every_enriched_post_once(spark, small_dir):
    merged = store.upsert_post_store(spark, small_dir)
    new = {r.post_id for r in log.enrich_messages(spark, small_dir).select("post_id").collect()}
    kept = tables.post_store(spark, small_dir).where(F.col("post_id").isNull() | ~F.col("post_id").isin(list(new)))
    assert merged.where(F.col("post_id").isin(list(new))).count() == len(new)
    assert _rows(merged.where(F.col("post_id").isNull() | ~F.col("post_id").isin(list(new)))) == _rows(kept)


def test_wire_records_are_ascii_json_of_all_fields(spark):
    rows = spark.createDataFrame([("1", 'é "\\\n\U0001F600', None), (None, None, 3)], "post_id string, tweet string, favourites_count long")
    values = [bytes(r[0]) for r in rows.select(wire.json_record(**{c: F.col(c) for c in rows.columns})).collect()]
    assert all(v.isascii() for v in values)
    assert [json.loads(v) for v in values] == [r.asDict() for r in rows.collect()]
