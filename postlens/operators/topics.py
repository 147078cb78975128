"""Sorting posts into topics by the words they share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators.enrich import lexicon_hits
from postlens.operators.statuses import first_posts, in_scope
from postlens.sources.wordlists import Lexicon

#: Hash buckets for words.  A topic's centre has one weight per bucket.
WORD_BUCKETS = 1 << 14


def complaints(statuses: DataFrame, lex: Lexicon) -> DataFrame:
    """``post_id`` and the distinct ``words`` of every product post with more negative than positive words."""
    posts = first_posts(in_scope(statuses)).select("id", text.tokens(text.clean_text("words")).alias("tokens"))

    def negative(tokens: F.Column) -> F.Column:
        against, for_it = lexicon_hits(tokens, lex)
        return against > for_it

    masks = ["", "usertag", "urltag"]
    # A filter on the tokens would clean every text again for each count.
    complaints_only = posts.select("id", F.explode(F.filter(F.array("tokens"), negative)).alias("tokens"))
    return complaints_only.select(
        F.col("id").alias("post_id"), F.array_distinct(F.filter("tokens", lambda t: ~t.isin(lex.of("stopword") + masks))).alias("words"))


def sort_into_topics(posts: DataFrame, topics: int = 10, seed: int = 1) -> DataFrame:
    """``posts`` (``post_id``, ``words``) with a ``topic`` from 1 to ``topics``.

    Clusters the posts by the cosine between their sets of words.  Posts without words go to topic 1."""
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True).transform(posts)
    worded = counted.where(F.size("words") > 0)
    wordless = posts.where(F.size("words") == 0).withColumn("topic", F.lit(1))
    if worded.isEmpty():
        return wordless
    means = KMeans(k=topics, seed=seed, distanceMeasure="cosine", predictionCol="cluster", maxIter=30)
    sorted_posts = means.fit(worded).transform(worded)
    return sorted_posts.select("post_id", "words", (F.col("cluster") + 1).alias("topic")).unionByName(wordless)


def telling_words(sorted_posts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words of each topic by ``weight``: its posts with the word, times the log of how much more often than
    elsewhere they have it."""
    words = sorted_posts.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("posts"))
    sizes = sorted_posts.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    everywhere = words.groupBy("word").agg(F.sum("posts").alias("all_posts"))
    total = sizes.agg(F.sum("size").alias("all_size"))
    weight = F.col("posts") * F.log(F.col("posts") * F.col("all_size") / (F.col("size") * F.col("all_posts")))
    weighed = (words.join(everywhere, "word").join(F.broadcast(sizes.join(total)), "topic")
               .select("topic", "word", "posts", weight.alias("weight")))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("weight"), "word"))
    return weighed.withColumn("place", place).where(F.col("place") <= top)
