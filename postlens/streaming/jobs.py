"""The producer and consumer jobs, and brand sentiment, as Structured Streaming
queries.

Every query requires a checkpoint location.  Sinks are idempotent per
micro-batch, so a restart from the checkpoint, or the replay of a batch that
was written but not committed, neither loses nor repeats rows:

* the producer writes through the file sink, whose metadata log commits
  each batch exactly once;
* ``foreachBatch`` sinks write each batch to its own folder keyed by batch id
  in overwrite mode, so a replayed batch replaces its own output; readers
  combine the batches.  The document store works the same way.

``trigger`` is a processing-time interval (20 seconds by default) or
``"available_now"`` to drain what has landed and stop, for backfills and tests.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import brands, scoring, text, wire
from postlens.operators import enrich as enr
from postlens.operators import messages as msg
from postlens.operators import statuses as st
from postlens.sources import sinks
from postlens.sources.documents import POSITION, DocumentStore
from postlens.sources.schemas import MESSAGE, STATUS
from postlens.sources.wordlists import Lexicon

DEFAULT_TRIGGER = "20 seconds"


def status_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Landed status files as a stream, with the declared nested schema."""
    r = spark.readStream.schema(STATUS).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The message log as a stream: landed log files offline, or a Kafka topic
    (``fmt='kafka'`` with ``subscribe`` and ``kafka.bootstrap.servers`` options)."""
    r = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        r = r.schema(MESSAGE)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.load(path)
    return r.load()


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


#: Partitions of bounded state for each core of the session.
STATE_PARTITIONS_PER_CORE = 2


def _start_with_bounded_state(writer, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state a watermark bounds, with no more state partitions than keep the cores busy.

    In every micro-batch, each partition of each stateful step writes files, however little it holds.  A new stream takes
    their number from the session, where it is set for the largest shuffles; one that starts again keeps its own."""
    setting = "spark.sql.shuffle.partitions"
    shuffles = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(shuffles), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        # The stream copies the session's settings before start() returns.
        return writer.start()
    finally:
        spark.conf.set(setting, shuffles)


def _require(checkpoint: str) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return checkpoint


# ---------------------------------------------------------------- producer

def start_ingest(statuses: DataFrame, log_path: str | None, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream in-scope statuses into the message log as JSON wire records.

    ``log_path`` is the folder of a file format; ``fmt='kafka'`` takes ``topic``
    and ``kafka.bootstrap.servers`` in ``options`` instead."""
    from postlens.plans.log import wire_posts

    records = sinks.wire_records(wire_posts(statuses))
    w = (records.writeStream.format(fmt).options(**(options or {}))
         .option("checkpointLocation", _require(checkpoint)).outputMode("append"))
    return _trigger(w.option("path", log_path) if log_path else w, trigger).start()


# ---------------------------------------------------------------- consumer

def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def start_enrich(messages: DataFrame, lex: Lexicon, store: DocumentStore | str, quarantine_path: str, checkpoint: str,
                 trigger: str = DEFAULT_TRIGGER, scorer=None, merge_every: int = 100, topic: str | None = msg.TOPIC,
                 write_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Append-mode micro-batches from the message log to the document store.

    Each batch keeps the newest message per post_id, as the store orders versions, enriches it and adds
    the documents to ``store`` (or a store of the default kind in that folder); rejects go to the batch's folder
    under ``quarantine_path``.  Every ``merge_every`` batches the store is merged.  ``topic`` None takes the messages of
    all topics.  For a database, ``write_batch(documents, batch_id)`` upserts instead; documents
    carry their log position, by which it can leave newer ones in place."""
    store = DocumentStore(store) if isinstance(store, str) else store

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one reading and parsing of the batch.  Only rejects are written with their value.
        parsed = msg.decoded(batch).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            docs = enr.enrich(msg.latest_per_post(msg.accepted_of(parsed, topic), store.newest), lex, scorer, carry=POSITION)
            if write_batch:
                write_batch(docs, batch_id)
            else:
                store.write(docs, "stream", batch_id, merge=(batch_id + 1) % merge_every == 0)
            sinks.write_documents(msg.rejects_of(parsed), _batch_dir(quarantine_path, batch_id))
        finally:
            parsed.unpersist()

    w = (messages.writeStream.foreachBatch(write)
         .option("checkpointLocation", _require(checkpoint)).outputMode("append"))
    return _trigger(w, trigger).start()


def read_documents(store: DocumentStore, spark: SparkSession) -> DataFrame:
    """The current enriched documents, without the log positions of their messages."""
    return store.read(spark).drop(*POSITION)


# ---------------------------------------------------------------- from feed to store

#: Of several deliveries of a post, the one with the greatest counter wins, then the latest, then the greatest text.
#: This needs no log position, so deliveries may arrive in any order and through any log.
DELIVERY = ("favourites_count", "date", "raw_tweet")


def start_feed_to_store(statuses: DataFrame, lex: Lexicon, log_path: str, store: DocumentStore, quarantine_path: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER, log_fmt: str = "parquet", log_options: dict[str, str] | None = None,
                        scorer=None) -> tuple[StreamingQuery, StreamingQuery]:
    """The whole path as two chained streams: statuses to the message log, and the log to the document store.

    The consumer reads nothing but the log.  Either stream can be stopped and started again at any point; both
    go on from their own checkpoint, and the store ends up the same.  Use a store whose ``newest`` is
    :data:`DELIVERY`.  With ``trigger="available_now"`` the producer ends before the consumer starts, so one call
    carries everything that has landed into the store."""
    producer = start_ingest(statuses, log_path, os.path.join(_require(checkpoint), "producer"), trigger, log_fmt, log_options)
    # The log exists once the first files are through.
    producer.processAllAvailable()
    log = message_stream(statuses.sparkSession, log_path, fmt=log_fmt, options=log_options)
    return producer, start_enrich(log, lex, store, quarantine_path, os.path.join(checkpoint, "consumer"), trigger, scorer, topic=None)


# ---------------------------------------------------------------- posts with a model's scores

def start_scored_posts(statuses: DataFrame, scores: DataFrame, model: str, sink_path: str, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Join posts and the scores that an external ``model`` gives them, two streams that may be days apart.

    Nothing waits for its other half.  Every batch writes what it learns of each post: its earliest copy, its greatest
    counter, its latest score.  :func:`read_scored_posts` puts the parts together, which gives the same
    documents in whatever order and however often they came, so neither stream has state or late rows."""
    words = text.full_text()
    copy, score = F.struct("created_at", words.alias("raw_tweet")), F.struct("scored_at", "logits")
    posts = st.in_scope(statuses).select(F.col("id").alias("post_id"), copy.alias("copy"), F.col("user.favourites_count").alias("favourites_count"),
                                         F.lit(None).cast("struct<scored_at: timestamp, logits: array<double>>").alias("score"))
    scored = scores.where(F.col("model") == model).select("post_id", F.lit(None).cast("struct<created_at: timestamp, raw_tweet: string>").alias("copy"),
                                                          F.lit(None).cast("bigint").alias("favourites_count"), score.alias("score"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_documents(_parts_together(batch), _batch_dir(sink_path, batch_id))

    w = (posts.unionByName(scored).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", _require(checkpoint)).outputMode("append"))
    return _trigger(w, trigger).start()


def _parts_together(parts: DataFrame) -> DataFrame:
    return parts.groupBy("post_id").agg(F.min("copy").alias("copy"), F.max("favourites_count").alias("favourites_count"), F.max("score").alias("score"))


def read_scored_posts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every post that has arrived, with its latest score or nulls."""
    posts = _parts_together(spark.read.parquet(sink_path)).where(F.col("copy").isNotNull())
    found = scoring.score_columns(F.col("score.logits"))
    return posts.select("post_id", F.col("copy.created_at").alias("date"), F.col("copy.raw_tweet").alias("raw_tweet"), text.clean_text("copy.raw_tweet").alias("tweet"),
                        brands.classify_brand("copy.raw_tweet").alias("classify"), found["predict"].alias("predict"), found["label"].alias("label"),
                        "favourites_count", F.col("score.scored_at").alias("scored_at"))


# ---------------------------------------------------------------- brand sentiment

def _post_stream(statuses: DataFrame) -> DataFrame:
    return st.in_scope(statuses).select(
        F.col("id").alias("post_id"), F.col("created_at").alias("date"),
        text.full_text().alias("raw_tweet"), F.col("user.favourites_count").alias("favourites_count"))


_COUNTS = ("posts", "pos_posts", "neg_posts", "signed", "predict")


def _summed(counted: DataFrame) -> DataFrame:
    return counted.groupBy("brand", "hour").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def _counted_before(spark: SparkSession, posts_path: str, batch_id: int, changed: DataFrame) -> DataFrame | None:
    """What earlier batches last counted for the posts in ``changed`` that they had seen, or None when there are none."""
    seen = changed.where("seen").select("id")
    low, high = seen.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return None
    earlier = spark.read.schema(f"{changed.schema.toDDL()}, batch long").parquet(posts_path)
    return (earlier.where((F.col("batch") < batch_id) & F.col("id").between(low, high)).join(seen, "id", "left_semi")
            .groupBy("id").agg(F.max_by(F.struct("brand", "hour", *_COUNTS), "batch").alias("post")).select("post.*"))


def start_brand_sentiment(statuses: DataFrame, lex: Lexicon, sink_path: str, checkpoint: str,
                          trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Hourly brand sentiment kept up to date as statuses stream in.

    Every post counts once, in the hour of its earliest copy, however late that
    copy arrives.  The state holds that copy and the times of the micro-batches that brought the
    post, which tell new posts, repeats and earlier copies apart.  Each batch writes how it counts its new and changed
    posts (``posts``), and by how much that changes their hours (``hours``), which :func:`read_brand_sentiment` adds up.
    Only when an earlier copy of a known post comes are earlier ``posts`` read, to take back what they counted.

    The state holds one copy per post id ever seen, so it grows with the feed;
    on a cluster, run this job with the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass`` set to
    ``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
    which keeps state on executor disk and checkpoints changes to the shared
    folder.  The windowed variant below bounds its state with a watermark."""
    # In a stream, the current time is that of the micro-batch, and stays the same when the batch runs again.
    now = F.current_timestamp()
    copy = F.struct("created_at", F.col("user.id").alias("author"), text.full_text().alias("raw_tweet"), now.alias("arrived"))
    posts = (st.in_scope(statuses).select("id", copy.alias("copy")).groupBy("id")
             .agg(F.min("copy").alias("copy"), F.min("copy.arrived").alias("first"), F.max("copy.arrived").alias("last"))
             .select("id", "copy", "first", "last", now.alias("now")))
    # A batch later than now was run before the clock was set back; what it counted is looked up.
    changes = posts.where((F.col("copy.arrived") == F.col("now")) | (F.col("last") > F.col("now"))).select(
        "id", "copy", ((F.col("first") != F.col("now")) | (F.col("last") != F.col("now"))).alias("seen"))
    posts_path, hours_path = os.path.join(sink_path, "posts"), os.path.join(sink_path, "hours")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = enr.enrich(batch.select(F.col("id").alias("post_id"), F.col("copy.created_at").alias("date"), F.col("copy.raw_tweet").alias("raw_tweet"),
                                        F.lit(None).cast("long").alias("favourites_count"), "seen"), lex, carry=("seen",))
        is_label = lambda label: F.coalesce(F.col("label") == label, F.lit(False)).cast("long")
        counted = found.select(F.col("post_id").alias("id"), "seen", F.col("classify").alias("brand"), wire.utc_hour("date").alias("hour"),
                               F.lit(1).cast("long").alias("posts"), is_label("Pos").alias("pos_posts"), is_label("Neg").alias("neg_posts"),
                               scoring.signed_sentiment("nor_predict", "label").alias("signed"), "predict")
        folder = _batch_dir(posts_path, batch_id)
        sinks.write_documents(counted, folder)
        changed = batch.sparkSession.read.schema(counted.schema).parquet(folder)
        hours, before = changed, _counted_before(batch.sparkSession, posts_path, batch_id, changed)
        if before is not None:
            hours = hours.select("brand", "hour", *_COUNTS).unionByName(before.select("brand", "hour", *[(-F.col(c)).alias(c) for c in _COUNTS]))
        sinks.write_documents(_summed(hours), _batch_dir(hours_path, batch_id))

    w = (changes.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", _require(checkpoint)).outputMode("update"))
    return _trigger(w, trigger).start()


def read_brand_sentiment(spark: SparkSession, sink_path: str) -> DataFrame:
    """Brand sentiment of every hour that has posts, from the changes of all batches."""
    totals = _summed(spark.read.parquet(os.path.join(sink_path, "hours")))
    return (totals.where(F.col("posts") > 0)
            .select("brand", "hour", "posts", "pos_posts", "neg_posts",
                    (F.col("signed") / F.col("posts")).alias("mean_signed"),
                    (F.col("predict") / F.col("posts")).alias("mean_predict")))


def start_brand_sentiment_windowed(statuses: DataFrame, lex: Lexicon, sink_path: str, checkpoint: str,
                                   window: str = "10 minutes", watermark: str = "2 hours",
                                   trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Ten-minute brand sentiment windows with an event-time watermark.

    Append mode emits each window once, after the watermark passes its end;
    rows older than the watermark are dropped, and deliveries are deduplicated
    within the watermark, so state stays bounded."""
    posts = (_post_stream(statuses)
             .withWatermark("date", watermark)
             .dropDuplicatesWithinWatermark(["post_id"]))
    enriched = enr.enrich(posts, lex)
    signed = scoring.signed_sentiment("nor_predict", "label")
    agg = (enriched.groupBy(F.window("date", window).alias("w"), F.col("classify").alias("brand"))
           .agg(F.count(F.lit(1)).alias("posts"),
                F.count(F.when(F.col("label") == "Pos", 1)).alias("pos_posts"),
                F.count(F.when(F.col("label") == "Neg", 1)).alias("neg_posts"),
                F.avg(signed).alias("mean_signed"))
           .select("brand", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "posts", "pos_posts", "neg_posts", "mean_signed"))
    w = (agg.writeStream.format("parquet").option("path", sink_path)
         .option("checkpointLocation", _require(checkpoint)).outputMode("append"))
    return _start_with_bounded_state(_trigger(w, trigger), statuses.sparkSession)
