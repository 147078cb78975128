"""Message values, dates and numbers written as text, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postlens.functions import scoring, wire
from postlens.operators import messages

VALUES = [
    (b'{"post_id":"7","date":"2024-03-05 01:02:03","tweet":"hi","favourites_count":3,"source":"x"}', ("7", "hi", 3, None)),
    (b' {"tweet":"a","tweet":"b","favourites_count":"12"} ', (None, "b", 12, None)),
    (b'{"tweet":"a","favourites_count":"12\\n"}', (None, "a", None, None)),
    (b'{"tweet":"\\ud83d\\ude00","favourites_count":1.5}', (None, "\U0001F600", None, None)),
    (b'{"tweet":"a"} trailing junk', (None, None, None, "bad_json")),
    (b'{"tweet":"a"},{"tweet":"b"}', (None, None, None, "bad_json")),
    # Accepted by lenient parsers, but no JSON.
    (b"{'tweet':'x'}", (None, None, None, "bad_json")),
    (b'{"tweet":"a","x":NaN}', (None, None, None, "bad_json")),
    (b'{"tweet":"a","x":+1}', (None, None, None, "bad_json")),
    (b'{"tweet":"a",}', (None, None, None, "bad_json")),
    # These close what the parser puts around a value, and open it again.
    (b'{"tweet":"a"}],"whole":true,"value":[{"tweet":"b"}', (None, None, None, "bad_json")),
    (b'{"tweet":"a"}},"whole":true,"again":{"value":{"tweet":"b"}', (None, None, None, "bad_json")),
    (b'{"tweet":"a"},"value":{"tweet":"b"}', (None, None, None, "bad_json")),
    (b'{"tweet":"a"}],"x":["', (None, None, None, "bad_json")),
    (b'{"tweet":"]}\\"","x":{"tweet":[1e5,-0.5,null,true]}}', (None, ']}"', None, None)),
    (b'{"tweet":"a"', (None, None, None, "bad_json")),
    (b'{"tweet":"\xff"}', (None, None, None, "bad_json")),
    (b'[{"tweet":"a"}]', (None, None, None, "bad_json")),
    (b'"text"', (None, None, None, "bad_json")),
    (b'null', (None, None, None, "bad_json")),
    (b'{"post_id":5,"tweet":null}', (None, None, None, "no_text")),
    (b'{}', (None, None, None, "no_text")),
    (b"", (None, None, None, "empty")),
    (None, (None, None, None, "null_value")),
]


def test_message_values(spark):
    log = spark.createDataFrame([("t", 0, i, v) for i, (v, _) in enumerate(VALUES)], "topic string, partition int, offset long, value binary")
    rows = messages.decoded(log.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    for row, (value, want) in zip(rows, VALUES, strict=True):
        assert (row.post_id, row.tweet, row.favourites_count, row.reason) == want, value


def test_each_value_is_parsed_once(spark, small_dir):
    from postlens.sources import tables
    plan = messages.accepted(tables.messages(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_dates_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Both lie in the hour that New York repeats when daylight saving ends.
        rows = spark.range(2).select(wire.utc_string(F.timestamp_seconds(F.lit(1730698200) + F.col("id") * 3600)).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r.d for r in rows) == ["2024-11-04 05:30:00", "2024-11-04 06:30:00"]


def test_numbers_as_text(spark):
    texts = ["0.9", " 1e-3", ".5", "7.", "0.9d", "0.8f", "NaN", "Infinity", "", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(wire.decimal_to_double("s").alias("n")).collect()
    assert [r.n for r in rows] == [0.9, 0.001, 0.5, 7.0] + [None] * 7


def test_null_tokens_have_no_hits(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row = spark.sql("SELECT cast(null AS array<string>) AS t").select(scoring.count_in(F.col("t"), ["bad"]).alias("n")).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert row.n is None
