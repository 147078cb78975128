"""Scoring texts with a model that is a table of weights per word piece.

Posts share most of their words, so every distinct word is cut into pieces
once, its pieces get their weights once, and both are joined back to the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import scoring, text
from postlens.operators.model import SEQ_LEN, encode
from postlens.workspace import cut_lineage

#: Words with more than this share of all occurrences are joined by broadcast, so that none fills a
#: task; there can be no more than 10,000 of them.
COMMON_SHARE = 1e-4


def piece_logits(texts: DataFrame, key: str, vocab: dict[str, int], weights: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """``key`` and two ``logits`` for every row of ``texts`` (``key``, ``tweet``: cleaned text) that has a text.

    ``weights`` has ``piece_id``, ``neg`` and ``pos``: what one occurrence of a piece adds to each logit.  A text is its
    first ``seq_len - 2`` pieces between the pieces that open and close it; pieces without weights add nothing."""
    room = seq_len - 2
    places = texts.where(F.col("tweet").isNotNull()).select(key, F.posexplode_outer(F.slice(text.tokens("tweet"), 1, room)).alias("place", "word"))
    words = places.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    add = weights.select("piece_id", F.struct("neg", "pos").alias("weight"))
    # Pieces of a word stand between the opening and the closing piece of its own encoding.
    ids = encode(F.col("word"), vocab, seq_len)
    pieces = (words.select("word", "n", ids.alias("e")).select("word", "n", F.posexplode(F.slice("e.input_ids", 2, F.aggregate("e.attention_mask", F.lit(0), lambda a, m: a + m) - 2))
                                                               .alias("at", "piece_id"))
              .join(F.broadcast(add), "piece_id", "left")
              .groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("at", "weight"))).alias("pieces")))
    pieces = cut_lineage(pieces.select("word", "n", F.col("pieces.weight").alias("pieces")))
    total = pieces.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > COMMON_SHARE * total
    found = places.join(F.broadcast(pieces.where(common).select("word", F.col("pieces").alias("common"))), "word", "left")
    # Words that have their pieces are dealt out by their text's key, under which the other join finds nothing.
    # No word holds a space.
    slot = F.when(F.col("common").isNull(), F.col("word")).otherwise(F.concat(F.lit(" "), F.col(key).cast("string")))
    rare = pieces.where(~common).select(F.col("word").alias("slot"), F.col("pieces").alias("rare"))
    joined = found.withColumn("slot", slot).join(rare, "slot", "left").select(key, "place", F.coalesce("common", "rare", F.array()).alias("pieces"))
    cut = F.slice(F.flatten(F.array_sort(F.collect_list(F.struct("place", "pieces")))["pieces"]), 1, room)
    ends = weights.where(F.col("piece_id").isin(vocab["[CLS]"], vocab["[SEP]"])).agg(F.sum("neg"), F.sum("pos")).first()
    summed = lambda name, end: F.aggregate("cut", F.lit(float(end or 0)), lambda a, w: a + F.coalesce(w[name], F.lit(0.0)))
    logits = F.array(summed("neg", ends[0]), summed("pos", ends[1]))
    return joined.groupBy(key).agg(cut.alias("cut")).select(key, logits.alias("logits"))


def rescore(store: DataFrame, vocab: dict[str, int], weights: DataFrame) -> DataFrame:
    """Every stored document with the label and confidence that a model gives its raw text, beside the label it had."""
    docs = cut_lineage(store.select("_id", "post_id", F.col("label").alias("old_label"), text.clean_text("raw_tweet").alias("tweet")))
    scores = scoring.score_columns(F.col("logits"))
    return docs.join(piece_logits(docs, "_id", vocab, weights), "_id", "left").select(
        "_id", "post_id", scores["predict"].alias("predict"), scores["label"].alias("label"), scores["nor_predict"].alias("nor_predict"),
        "old_label", (scores["label"] != F.col("old_label")).alias("changed"))
