"""Producer and consumer jobs around the message log.

* ``ingest_statuses``: landed statuses -> English posts about tracked products
  -> JSON wire records in the message log.
* ``enrich_messages``: message log -> parse, clean, brand, score, terms ->
  one document per post_id, with rejects in a quarantine table.

Both write their output to a new folder for each run, under the session's
shared checkpoint folder, so runs at the same time and results that are still
being read never disturb each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text, wire
from postlens.operators import enrich as enr
from postlens.operators import messages as msg
from postlens.operators import statuses as st
from postlens.operators import store
from postlens.plans.posts import load_lexicon
from postlens.sources import sinks, tables
from postlens.sources.documents import POSITION, DocumentStore
from postlens.workspace import job_dir


# ---------------------------------------------------------------- producer

def wire_posts(statuses: DataFrame) -> DataFrame:
    """Producer records of in-scope statuses, one per delivery."""
    return st.in_scope(statuses).select(
        F.col("id").cast("string").alias("post_id"),
        wire.utc_string("created_at").alias("date"),
        text.full_text().alias("tweet"),
        F.col("user.favourites_count").alias("favourites_count"),
    )


def decode_wire(log: DataFrame) -> DataFrame:
    """Decode written wire values back into the four producer fields."""
    v = F.try_parse_json(F.col("value").cast("string"))
    return log.select(
        F.try_variant_get(v, "$.post_id", "string").alias("post_id"),
        F.try_variant_get(v, "$.date", "string").alias("date"),
        F.try_variant_get(v, "$.tweet", "string").alias("tweet"),
        F.try_variant_get(v, "$.favourites_count", "bigint").alias("favourites_count"),
    )


def ingest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write producer records to the message log and return them decoded."""
    out = job_dir(spark, "ingest_statuses")
    sinks.write_message_log(sinks.wire_records(wire_posts(tables.statuses(spark, data_dir))), out)
    return decode_wire(sinks.read_written(spark, out))


# ---------------------------------------------------------------- consumer

def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse(tables.messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "quarantine_bad_messages")
    sinks.write_documents(msg.rejects(tables.messages(spark, data_dir)), out)
    return sinks.read_written(spark, out)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.late(tables.messages(spark, data_dir))


def message_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.lag_report(tables.messages(spark, data_dir))


def message_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.redelivery_report(tables.messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.offset_gaps(tables.messages(spark, data_dir))


def enriched_messages(messages: DataFrame, lex, scorer=None, compat: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages, one per post_id (latest wins), enriched."""
    posts = msg.latest_per_post(msg.accepted(messages)).select("post_id", "date", "raw_tweet", "favourites_count", *carry)
    return enr.enrich_compat(posts, lex, scorer) if compat else enr.enrich(posts, lex, scorer, carry)


def run_enrichment(spark: SparkSession, messages: DataFrame, lex, out_dir: str, scorer=None) -> DataFrame:
    """Add the documents of a batch of messages to the store in ``out_dir`` and write its rejects; return all
    documents that the store holds."""
    store = DocumentStore(out_dir + "/documents")
    store.write(enriched_messages(messages, lex, scorer, carry=POSITION))
    sinks.write_documents(msg.rejects(messages), out_dir + "/quarantine")
    return store.read(spark).drop(*POSITION)


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "enrich_messages")
    return run_enrichment(spark, tables.messages(spark, data_dir), load_lexicon(spark, data_dir), out)


def enrich_messages_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as originally stored: quirky cleaning, substring brands, seven
    text fields (predict as text), keyed by post_id."""
    lex = load_lexicon(spark, data_dir)
    docs = enriched_messages(tables.messages(spark, data_dir), lex, compat=True)
    return docs.select(
        "post_id",
        wire.utc_string("date").alias("date"),
        "raw_tweet", "tweet", "classify",
        F.col("predict").cast("string").alias("predict"), "label",
        F.col("favourites_count").cast("string").alias("favourites_count"))


def export_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return store.as_stored(enriched_messages(tables.messages(spark, data_dir), lex))


def backfill_range(spark: SparkSession, messages: DataFrame, stored: DataFrame, lex, start: str, end: str,
                   docs_out: str, store_out: str) -> DataFrame:
    """Re-enrich the messages appended in [start, end) and upsert them into the
    store, leaving documents of other posts untouched.  Returns the range's
    enriched rows, written once to ``docs_out``; the merged store goes to ``store_out``."""
    in_range = messages.where((F.col("timestamp") >= F.to_timestamp(F.lit(start)))
                              & (F.col("timestamp") < F.to_timestamp(F.lit(end))))
    sinks.write_documents(enriched_messages(in_range, lex), docs_out)
    docs = sinks.read_written(messages.sparkSession, docs_out)
    sinks.write_documents(store.upsert(stored, store.as_stored(docs)), store_out)
    return docs


def backfill_message_range(spark: SparkSession, data_dir: str, start: str = "2024-03-08 00:00:00+00:00",
                           end: str = "2024-03-09 00:00:00+00:00") -> DataFrame:
    out = job_dir(spark, "backfill_message_range")
    lex = load_lexicon(spark, data_dir)
    return backfill_range(spark, tables.messages(spark, data_dir), tables.post_store(spark, data_dir), lex,
                          start, end, out + "/documents", out + "/store")


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

OFFSET_GAPS_SQL = """
WITH present AS (
    SELECT DISTINCT topic, "partition", "offset" FROM messages
), nxt AS (
    SELECT topic, "partition", "offset",
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
    FROM present
)
SELECT topic, "partition" AS partition, "offset" + 1 AS gap_start, next_offset - 1 AS gap_end,
       next_offset - "offset" - 1 AS missing
FROM nxt
WHERE next_offset - "offset" > 1
"""

# Hourly lag per partition: a date counts only when the value is a JSON object whose
# date is a string of the wire form, optionally with an offset that is applied.
MESSAGE_LAG_REPORT_SQL = r"""
WITH parsed AS (
    SELECT "partition", "timestamp", try(json(try(decode(value)))) AS j
    FROM messages
), dated AS (
    SELECT "partition", "timestamp",
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.date') = 'VARCHAR'
                THEN json_extract_string(j, '$.date') END AS date_text
    FROM parsed
), lags AS (
    SELECT "partition",
           to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
           (epoch_us("timestamp") - epoch_us(
               CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
                    THEN try_strptime(CASE WHEN length(date_text) = 19 THEN date_text || '+00:00' ELSE date_text END,
                                      '%Y-%m-%d %H:%M:%S%z') END)) / 1e6 AS lag
    FROM dated
)
SELECT "partition", hour, count(*) AS messages, count(lag) AS dated, avg(lag) AS mean_lag,
       max(lag) AS max_lag, count(CASE WHEN lag > 3600 THEN 1 END) AS late
FROM lags
GROUP BY "partition", hour
"""

# Messages appended more than an hour after their date, dated by the same rule.
LATE_MESSAGES_SQL = r"""
WITH parsed AS (
    SELECT topic, "partition", "offset", "timestamp", try(json(try(decode(value)))) AS j
    FROM messages
), fields AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.post_id') = 'VARCHAR'
                THEN json_extract_string(j, '$.post_id') END AS post_id,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.date') = 'VARCHAR'
                THEN json_extract_string(j, '$.date') END AS date_text
    FROM parsed
), dated AS (
    SELECT topic, "partition", "offset", post_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
                THEN try_strptime(CASE WHEN length(date_text) = 19 THEN date_text || '+00:00' ELSE date_text END,
                                  '%Y-%m-%d %H:%M:%S%z') END AS date,
           "timestamp"
    FROM fields
)
SELECT topic, "partition", "offset", post_id, date, "timestamp",
       (epoch_us("timestamp") - epoch_us(date)) / 1e6 AS lag_seconds
FROM dated
WHERE date IS NOT NULL AND (epoch_us("timestamp") - epoch_us(date)) / 1e6 > 3600
"""

# Typed fields of every message: strings only when the JSON field is a string, the
# counter from a JSON integer or a string of digits, nulls for anything else.
PARSE_MESSAGES_SQL = r"""
WITH parsed AS (
    SELECT topic, "partition", "offset", "timestamp", try(json(try(decode(value)))) AS j
    FROM messages
), fields AS (
    SELECT topic, "partition", "offset", "timestamp",
           coalesce(json_type(j) = 'OBJECT', false) AS is_object,
           json_type(j, '$.post_id') AS post_id_type, json_extract_string(j, '$.post_id') AS post_id_text,
           json_type(j, '$.date') AS date_type, json_extract_string(j, '$.date') AS date_text,
           json_type(j, '$.tweet') AS tweet_type, json_extract_string(j, '$.tweet') AS tweet_text,
           json_type(j, '$.favourites_count') AS count_type,
           json_extract_string(j, '$.favourites_count') AS count_text
    FROM parsed
)
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN is_object AND post_id_type = 'VARCHAR' THEN post_id_text END AS post_id,
       CASE WHEN is_object AND date_type = 'VARCHAR'
                 AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
            THEN try_strptime(CASE WHEN length(date_text) = 19 THEN date_text || '+00:00' ELSE date_text END,
                              '%Y-%m-%d %H:%M:%S%z') END AS date,
       CASE WHEN is_object AND tweet_type = 'VARCHAR' THEN tweet_text END AS tweet,
       CASE WHEN is_object AND count_type IN ('BIGINT', 'UBIGINT') THEN try_cast(count_text AS BIGINT)
            WHEN is_object AND count_type = 'VARCHAR' AND regexp_full_match(count_text, '[0-9]+')
            THEN try_cast(count_text AS BIGINT) END AS favourites_count
FROM fields
"""

# Messages that cannot become a post with the first reason that applies.  The value
# text is decoded as UTF-8; a value that is not valid UTF-8 makes this statement fail.
QUARANTINE_BAD_MESSAGES_SQL = r"""
WITH parsed AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           try(json(try(decode(value)))) AS j
    FROM messages
), reasons AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN octet_length(value) = 0 THEN 'empty'
                WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'bad_json'
                WHEN json_type(j, '$.tweet') IS DISTINCT FROM 'VARCHAR' THEN 'no_text' END AS reason
    FROM parsed
)
SELECT topic, "partition", "offset", "timestamp", reason, decode(value) AS value_text
FROM reasons
WHERE reason IS NOT NULL
"""

# Repeats are found here by ordering each topic's messages of one post.
MESSAGE_REDELIVERY_REPORT_SQL = r"""
WITH parsed AS (
    SELECT topic, "partition", "offset", "timestamp", try(json(try(decode(value)))) AS j
    FROM messages
), keyed AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.post_id') = 'VARCHAR'
                THEN nullif(json_extract_string(j, '$.post_id'), '') END AS post_id
    FROM parsed
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, post_id ORDER BY "timestamp", "partition", "offset") AS delivery
    FROM keyed
)
SELECT topic, "partition", to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS messages,
       count(post_id) AS keyed, count(CASE WHEN post_id IS NOT NULL AND delivery > 1 THEN 1 END) AS redelivered
FROM numbered
GROUP BY 1, 2, 3
"""
