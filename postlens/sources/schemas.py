"""Declared schemas of every record shape the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_NESTED_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
])

STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("favourites_count", T.LongType()),
    ])),
    T.StructField("retweeted_status", _NESTED_STATUS),
    T.StructField("quoted_status", _NESTED_STATUS),
])

MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STORED_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("raw_tweet", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("classify", T.StringType()),
    T.StructField("predict", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("favourites_count", T.StringType()),
])

MODEL_SCORE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

SENTIMENT_LABEL = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
])

WORDPIECE = T.StructType([
    T.StructField("piece_id", T.IntegerType()),
    T.StructField("piece", T.StringType()),
])

GOLD_LABEL = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("settled_at", T.TimestampType()),
])

# What one occurrence of a word piece adds to the logits of a two-class model.
PIECE_WEIGHT = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("neg", T.DoubleType()),
    T.StructField("pos", T.DoubleType()),
])

# Enriched post: the nine computed columns keyed by post_id.
ENRICHED_COLUMNS = ["post_id", "date", "raw_tweet", "tweet", "classify", "predict",
                    "nor_predict", "label", "favourites_count", "Wordcloud"]

ENRICHED_DOCUMENT = ("post_id string, date timestamp, raw_tweet string, tweet string, classify string, predict double, "
                     "nor_predict double, label string, favourites_count bigint, Wordcloud array<string>")

# Stored document: seven text fields keyed by post_id.
STORED_COLUMNS = ["post_id", "date", "raw_tweet", "tweet", "classify", "predict", "label",
                  "favourites_count"]

TABLE_SCHEMAS = {
    "statuses": STATUS,
    "messages": MESSAGE,
    "post_store": STORED_DOCUMENT,
    "model_scores": MODEL_SCORE,
    "sentiment_labels": SENTIMENT_LABEL,
    "lexicon": LEXICON,
    "wordpieces": WORDPIECE,
    "gold_labels": GOLD_LABEL,
    "sentiment_model": PIECE_WEIGHT,
}
