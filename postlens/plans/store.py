"""Jobs on the document store: duplicates, reload, reconciliation, re-cleaning
and merging fresh documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from postlens.functions import wire
from postlens.operators import messages as msg
from postlens.operators import erasure, piece_scores, store
from postlens.plans.log import enriched_messages
from postlens.plans.posts import load_lexicon
from postlens.sources import sinks, tables
from postlens.sources.documents import DocumentStore
from postlens.sources.schemas import STORED_DOCUMENT
from postlens.sources.wordlists import vocabulary
from postlens.workspace import job_dir


def post_store_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.duplicates(tables.post_store(spark, data_dir))


def reload_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.reload(tables.post_store(spark, data_dir))


def reconcile_store_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.reconcile(msg.accepted(tables.messages(spark, data_dir)), tables.post_store(spark, data_dir))


def reclean_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.reclean(tables.post_store(spark, data_dir), load_lexicon(spark, data_dir))


def upsert_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the enriched message log into the store and write the merged store."""
    out = job_dir(spark, "upsert_post_store")
    new_docs = out + "/new_documents"
    lex = load_lexicon(spark, data_dir)
    sinks.write_documents(store.as_stored(enriched_messages(tables.messages(spark, data_dir), lex)), new_docs)
    merged = store.upsert(tables.post_store(spark, data_dir), sinks.read_written(spark, new_docs))
    sinks.write_documents(merged, out + "/store")
    return sinks.read_written(spark, out + "/store")


def archive_documents(docs: DataFrame, archive: DocumentStore, remaining: DocumentStore, cutoff: str) -> None:
    """Move documents dated before ``cutoff`` from a store to an archive split by UTC day, and the others to ``remaining``.

    The archive is complete before the remaining store is written, so a run that stops half-way loses nothing, and since both are keyed it
    can be repeated.  Documents without a valid date are never old."""
    date = wire.parse_wire_date("date", allow_offset=False)
    old = F.coalesce(date < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    archive.write(docs.where(old).withColumn("day", wire.utc_day(date)))
    remaining.write(docs.where(~old))


def archive_post_store(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-04 00:00:00+00:00") -> DataFrame:
    """Archive old documents; return where every document is now."""
    out = job_dir(spark, "archive_post_store")
    archive = DocumentStore(out + "/archive", StructType([*STORED_DOCUMENT.fields, StructField("day", DateType())]), key="_id", newest=(), split="day")
    remaining = DocumentStore(out + "/store", STORED_DOCUMENT, key="_id", newest=())
    archive_documents(tables.post_store(spark, data_dir), archive, remaining, cutoff)
    columns = [c for c in STORED_DOCUMENT.names if c != "_id"]
    return (archive.read(spark).withColumn("place", F.lit("archive"))
            .unionByName(remaining.read(spark).withColumns({"place": F.lit("store"), "day": F.lit(None).cast("date")}))
            .select("_id", "place", "day", *columns))


def erase_authors(spark: SparkSession, data_dir: str, users: tuple[int, ...] = (4611686018431578114, 4611686018431578115)) -> DataFrame:
    """Erase accounts from all tables; return how many rows went with each post.

    The tables without the erased rows are written as a new data folder, and the record of removals beside them."""
    out = job_dir(spark, "erase_authors")
    names = ("statuses", "messages", "post_store", "model_scores", "sentiment_labels", "gold_labels")
    marked = erasure.erase({name: tables.read_table(spark, data_dir, name) for name in names}, list(users))
    for name, rows in erasure.remaining(marked).items():
        sinks.write_documents(rows, tables.table_path(out, name))
    sinks.write_documents(erasure.removals(marked), out + "/removals")
    return sinks.read_written(spark, out + "/removals")


def rescore_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document with the supplied model, write the predictions to a table and return it."""
    out = job_dir(spark, "rescore_post_store")
    vocab = vocabulary(tables.wordpieces(spark, data_dir))
    sinks.write_documents(piece_scores.rescore(tables.post_store(spark, data_dir), vocab, tables.sentiment_model(spark, data_dir)), out)
    return sinks.read_written(spark, out)


def document_store_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document, written to an empty store and read back from it.

    The documents go through the writer of the enrichment jobs, here keyed by ``_id``, and are written twice,
    which must leave the store as it was."""
    copy = DocumentStore(job_dir(spark, "document_store_sink_roundtrip"), STORED_DOCUMENT, key="_id", newest=())
    for _ in range(2):
        copy.write(tables.post_store(spark, data_dir))
    return copy.read(spark)


# Reference SQL over the raw tables (DuckDB dialect), used by the tests.

DOCUMENT_STORE_SINK_ROUNDTRIP_SQL = """
SELECT _id, post_id, date, raw_tweet, tweet, classify, predict, label, favourites_count
FROM post_store
"""

POST_STORE_DUPLICATES_SQL = """
SELECT min(_id) AS kept_id, post_id, count(*) AS copies
FROM post_store
GROUP BY post_id, date, raw_tweet, tweet, classify, predict, label, favourites_count
HAVING count(*) >= 2
"""

# Post ids of accepted log messages against the store: present in either, with counts.
RECONCILE_STORE_WITH_LOG_SQL = r"""
WITH parsed AS (
    SELECT value, try(json(try(decode(value)))) AS j
    FROM messages
    WHERE topic = 'device_posts'
), accepted AS (
    SELECT CASE WHEN json_type(j, '$.post_id') = 'VARCHAR' THEN json_extract_string(j, '$.post_id') END AS post_id
    FROM parsed
    WHERE value IS NOT NULL AND octet_length(value) > 0
      AND coalesce(json_type(j) = 'OBJECT', false)
      AND json_type(j, '$.tweet') = 'VARCHAR'
), log_ids AS (
    SELECT post_id, count(*) AS log_messages
    FROM accepted
    WHERE post_id IS NOT NULL AND post_id <> ''
    GROUP BY post_id
), store_ids AS (
    SELECT post_id, count(*) AS store_docs
    FROM post_store
    WHERE post_id IS NOT NULL
    GROUP BY post_id
)
SELECT coalesce(l.post_id, s.post_id) AS post_id,
       l.log_messages IS NOT NULL AS in_log,
       s.store_docs IS NOT NULL AS in_store,
       CAST(coalesce(s.store_docs, 0) AS BIGINT) AS store_docs,
       CAST(coalesce(l.log_messages, 0) AS BIGINT) AS log_messages
FROM log_ids l FULL OUTER JOIN store_ids s ON l.post_id = s.post_id
"""

ARCHIVE_POST_STORE_SQL = r"""
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS moment
    FROM post_store
), placed AS (
    SELECT *, coalesce(moment < TIMESTAMP '2024-03-04', false) AS old FROM dated
)
SELECT _id, CASE WHEN old THEN 'archive' ELSE 'store' END AS place, CASE WHEN old THEN CAST(moment AS DATE) END AS day,
       post_id, date, raw_tweet, tweet, classify, predict, label, favourites_count
FROM placed
"""
