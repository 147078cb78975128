"""Streaming jobs over small made-up files that arrive one by one, with restarts between them."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from postlens.operators import brand_reports, enrich
from postlens.sources.documents import DocumentStore
from postlens.sources.schemas import MESSAGE, MODEL_SCORE, STATUS
from postlens.sources.wordlists import Lexicon
from postlens.streaming import jobs

LEXICON = Lexicon({"positive": ["great"], "negative": ["bad"], "adjective": ["great", "bad"]})


def _status(post_id, hour, words, author=1):
    return (post_id, datetime(2024, 3, 5, hour), "en", words, None, (author, "a", 3), None, None)


def test_earlier_copy_moves_a_post_to_its_own_hour_and_brand(spark, tmp_path):
    arrivals = [
        [_status(1, 9, "great iphone 15"), _status(2, 9, "bad samsung"), _status(2, 9, "bad samsung")],
        [_status(1, 9, "great iphone 15"), _status(2, 7, "great iphone 15"), _status(3, 1, "bad samsung")],
        [_status(1, 12, "bad samsung"), _status(3, 1, "bad samsung", author=None)],
    ]
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    for rows in arrivals:
        spark.createDataFrame(rows, STATUS).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_brand_sentiment(jobs.status_stream(spark, landing), LEXICON, sink, str(tmp_path / "checkpoint"),
                                   trigger="available_now").awaitTermination()
    got = {(r.brand, r.hour.hour): tuple(r)[2:] for r in jobs.read_brand_sentiment(spark, sink).collect()}
    want = {(r.brand, r.hour.hour): tuple(r)[2:] for r in brand_reports.sentiment_hourly(
        enrich.enrich_statuses(spark.read.schema(STATUS).parquet(landing), LEXICON)).collect()}
    assert {hour: counts[:3] for (_, hour), counts in got.items()} == {9: (1, 1, 0), 7: (1, 1, 0), 1: (1, 0, 1)}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_repeated_posts_are_told_apart_without_python(spark, tmp_path, capsys):
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    for likes in (1, 2):
        row = (*_status(1, 9, "great iphone 15")[:5], (1, "a", likes), None, None)
        spark.createDataFrame([row], STATUS).write.mode("append").parquet(landing)
        query = jobs.start_brand_sentiment(jobs.status_stream(spark, landing), LEXICON, sink, str(tmp_path / "checkpoint"), trigger="available_now")
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    assert spark.read.parquet(f"{sink}/posts").count() == 1


@pytest.mark.parametrize("merge_every", [1, 2, 100])
def test_store_keeps_the_newest_document_and_each_reject_once(spark, tmp_path, merge_every):
    def message(offset, minute, value):
        return None, value if isinstance(value, bytes) else json.dumps(value).encode(), "device_posts", 0, offset, datetime(2024, 3, 5, 1, minute), 0

    arrivals = [
        [message(0, 5, {"post_id": "a", "tweet": "new"}), message(1, 1, {"post_id": "b", "tweet": "only"}), message(2, 1, b"{")],
        [message(3, 2, {"post_id": "a", "tweet": "older"}), message(4, 2, b"")],
        [message(5, 9, {"post_id": "b", "tweet": "newest"})],
    ]
    landing, store, bad = (str(tmp_path / name) for name in ("landing", "store", "bad"))
    for rows in arrivals:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(landing)
        jobs.start_enrich(jobs.message_stream(spark, landing), LEXICON, store, bad, str(tmp_path / "checkpoint"),
                          trigger="available_now", merge_every=merge_every).awaitTermination()
    assert sorted((r.post_id, r.raw_tweet) for r in jobs.read_documents(DocumentStore(store), spark).collect()) == [("a", "new"), ("b", "newest")]
    assert sorted((r.offset, r.reason) for r in spark.read.parquet(bad).collect()) == [(2, "bad_json"), (4, "empty")]
    if merge_every == 1:
        # The last batch, run again, replaces its own output, its base included.
        last = spark.read.parquet(f"{store}/kind=change/writer=stream/batch=2")
        DocumentStore(store).write(spark.createDataFrame(last.collect(), last.schema), "stream", 2, merge=True)
        assert spark.read.parquet(f"{store}/kind=base/writer=stream/batch=2").count() == 2
        assert jobs.read_documents(DocumentStore(store), spark).count() == 2


def test_documents_can_go_to_another_writer(spark, tmp_path):
    landing, seen = str(tmp_path / "landing"), []
    spark.createDataFrame([(None, b'{"post_id":"a","tweet":"x"}', "device_posts", 0, 7, datetime(2024, 3, 5), 0)],
                          MESSAGE).write.parquet(landing)
    jobs.start_enrich(jobs.message_stream(spark, landing), LEXICON, "", str(tmp_path / "bad"), str(tmp_path / "checkpoint"),
                      trigger="available_now",
                      write_batch=lambda docs, i: seen.extend((i, r.post_id, r.offset) for r in docs.collect())).awaitTermination()
    assert seen == [(0, "a", 7)]


def test_values_of_accepted_messages_are_not_held_in_memory(spark, tmp_path):
    size = 1_000_000
    accepted = json.dumps({"post_id": "a", "tweet": "x", "unused": "y" * size}).encode()
    values, landing, held = [accepted, None, b"", b"{", b"\xff", b'{"tweet":1}'], str(tmp_path / "landing"), []
    spark.createDataFrame([(None, v, "device_posts", 0, i, datetime(2024, 3, 5), 0) for i, v in enumerate(values)], MESSAGE).write.parquet(landing)

    def write_batch(docs, _):
        assert [r.post_id for r in docs.collect()] == ["a"]
        held.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    jobs.start_enrich(jobs.message_stream(spark, landing), LEXICON, "", str(tmp_path / "bad"), str(tmp_path / "checkpoint"),
                      trigger="available_now", write_batch=write_batch).awaitTermination()
    assert len(held) == 1 and 0 < held[0] < size
    bad = spark.read.parquet(str(tmp_path / "bad")).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in bad] == [(1, "null_value"), (2, "empty"), (3, "bad_json"), (4, "bad_json"), (5, "no_text")]
    assert [r.value_text for r in bad if r.offset != 4] == [None, "", "{", '{"tweet":1}']


def test_feed_reaches_store_whatever_the_order_and_restarts(spark, tmp_path):
    """Deliveries arrive in three orders, with restarts of both streams between files, and once with a batch run again."""
    def status(post_id, hour, words, likes):
        return (post_id, datetime(2024, 3, 5, hour), "en", words, None, (1, "a", likes), None, None)

    files = [[status(1, 9, "great iphone", 5), status(2, 9, "bad samsung \U0001F600\n", None), status(9, 1, "no product", 1)],
             [status(1, 8, "the iphone won", 7), status(2, 7, "bad samsung", 0)],
             [status(1, 9, "iphone late, same likes", 7), status(1, 9, "iphone late, same like", 7)]]
    found = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 1, 0]), ("c", [1, 2, 0])):
        root = str(tmp_path / name)
        store = DocumentStore(f"{root}/store", newest=jobs.DELIVERY, fmt="json" if name == "c" else "parquet")
        for i in order:
            spark.createDataFrame(files[i], STATUS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            for query in jobs.start_feed_to_store(jobs.status_stream(spark, f"{root}/landing"), LEXICON, f"{root}/log", store, f"{root}/bad",
                                                  f"{root}/checkpoint", trigger="available_now"):
                query.awaitTermination()
        if name == "b":
            log = spark.read.parquet(f"{root}/log")
            assert log.count() == 6
            again = spark.read.parquet(f"{root}/store/kind=change/writer=stream/batch=0")
            store.write(spark.createDataFrame(again.collect(), again.schema), "stream", 0)
        found.append(sorted(tuple(r) for r in jobs.read_documents(store, spark).collect()))
    assert [(r[0], r[1].hour, r[2], r[8]) for r in found[0]] == [("1", 9, "iphone late, same likes", 7), ("2", 7, "bad samsung", 0)]
    assert found[0] == found[1] == found[2]


def test_scores_find_their_posts_in_any_order(spark, tmp_path):
    """A score before its post, one after it, a later one, one of another model, and a restart between all of them."""
    scores = [[(1, "m", [0.0, 2.0], datetime(2024, 3, 5, 1)), (2, "x", [9.0, 0.0], datetime(2024, 3, 5, 1))],
              [(1, "m", [3.0, 0.0], datetime(2024, 3, 7)), (3, "m", [], datetime(2024, 3, 7)), (8, "m", [1.0, 0.0], datetime(2024, 3, 7))], []]
    posts = [[_status(2, 9, "my samsung")], [_status(1, 9, "my iphone late"), _status(3, 9, "my iphone")], [_status(1, 8, "my iphone")]]
    for post_rows, score_rows in zip(posts, scores, strict=True):
        spark.createDataFrame(post_rows, STATUS).write.mode("append").parquet(str(tmp_path / "posts"))
        spark.createDataFrame(score_rows, MODEL_SCORE).write.mode("append").parquet(str(tmp_path / "scores"))
        jobs.start_scored_posts(jobs.status_stream(spark, str(tmp_path / "posts")), spark.readStream.schema(MODEL_SCORE).parquet(str(tmp_path / "scores")), "m",
                                str(tmp_path / "sink"), str(tmp_path / "checkpoint"), trigger="available_now").awaitTermination()
    rows = jobs.read_scored_posts(spark, str(tmp_path / "sink")).orderBy("post_id").collect()
    assert [(r.post_id, r.raw_tweet, r.classify, r.label, r.scored_at and r.scored_at.day) for r in rows] == [
        (1, "my iphone", "apple", "Neg", 7), (2, "my samsung", "samsung", None, None), (3, "my iphone", "apple", None, 7)]


def test_windowed_state_is_not_split_by_the_size_of_shuffles(spark, tmp_path):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), tmp_path / "checkpoint"
    setting, partitions = "spark.sql.shuffle.partitions", 3 * jobs.STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    before = spark.conf.get(setting)
    spark.conf.set(setting, partitions)
    try:
        for hour in (3, 9):
            rows = [_status(hour, hour, "great iphone 15"), _status(hour, hour, "great iphone 15"), _status(hour + 1, hour, "bad iphone 15")]
            spark.createDataFrame(rows, STATUS).coalesce(1).write.mode("append").parquet(landing)
            jobs.start_brand_sentiment_windowed(jobs.status_stream(spark, landing), LEXICON, sink, str(checkpoint), trigger="available_now").awaitTermination()
        assert spark.conf.get(setting) == str(partitions)
    finally:
        spark.conf.set(setting, before)
    for step in ("0", "1"):
        held = [p for p in (checkpoint / "state" / step).iterdir() if p.name.isdigit()]
        assert 0 < len(held) <= partitions // 3
    assert [(r.brand, r.window_start.hour, r.posts, r.pos_posts, r.neg_posts) for r in spark.read.parquet(sink).collect()] == [("apple", 3, 2, 1, 1)]
