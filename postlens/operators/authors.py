"""Author analytics over the raw feed: activity, sessions, copy-paste campaigns,
hashtags, links and languages.

Busy accounts (a deals bot writes about a tenth of the feed) make ``user.id``
a hot key.  Every per-author result is therefore computed from partial
aggregates: rows collapse per id or per (author, hour) before the shuffle on
the author, and no step buffers all of one author's posts in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import brands, text, wire
from postlens.operators.statuses import earliest_copy, first_posts, in_scope


def _author_posts(statuses: DataFrame) -> DataFrame:
    """One row per (author, id) with the author fields; copies collapse map-side.

    Copies of an id are not promised to agree, so an id that shows up under
    two authors counts for both, and each copy's own time picks the name."""
    return (statuses.groupBy(F.col("user.id").alias("user_id"), "id")
            .agg(F.min("created_at").alias("first"),
                 F.max("created_at").alias("last"),
                 F.max_by("user.screen_name", "created_at").alias("screen_name"),
                 F.max("user.favourites_count").alias("fav"),
                 F.max(F.col("retweeted_status").isNotNull().cast("int")).alias("is_repost")))


def activity(statuses: DataFrame) -> DataFrame:
    """Posts, first and last post, latest screen name, top counter and reposts per author.

    Every aggregate is algebraic, so a hot author sends one partial row per
    map task through the shuffle."""
    posts = _author_posts(statuses)
    return (posts.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.min("first").alias("first_post"),
                 F.max("last").alias("last_post"),
                 F.max_by("screen_name", F.struct("last", "id")).alias("screen_name"),
                 F.max("fav").alias("max_favourites"),
                 F.sum("is_repost").cast("bigint").alias("reposts")))


def sessions(statuses: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per author: a new session starts after more than ``gap_seconds``
    without a post (exactly the gap continues the session).

    Two levels keep a hot author from landing in one task: sessions are first
    cut within (author, hour bucket) partitions, then the bucket-level sessions
    (far fewer rows) are stitched across bucket borders per author."""
    posts = (earliest_copy(statuses, {"user_id": F.col("user.id"), "ts": F.col("created_at")})
             .withColumn("t", F.unix_micros("ts"))
             .withColumn("bucket", F.floor(F.col("t") / (bucket_seconds * 1_000_000))))
    gap = gap_seconds * 1_000_000
    w1 = Window.partitionBy("user_id", "bucket").orderBy("t")
    lvl1 = (posts.withColumn("prev", F.lag("t").over(w1))
            .withColumn("new", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap)).cast("int"))
            .withColumn("sid", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = (lvl1.groupBy("user_id", "bucket", "sid")
              .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("posts")))
    w2 = Window.partitionBy("user_id").orderBy("start")
    stitched = (pieces.withColumn("prev_end", F.lag("end").over(w2))
                .withColumn("new", (F.col("prev_end").isNull()
                                    | (F.col("start") - F.col("prev_end") > gap)).cast("int"))
                .withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    return (stitched.groupBy("user_id", "session")
            .agg(F.min("start").alias("s"), F.max("end").alias("e"), F.sum("posts").alias("posts"))
            .select("user_id", F.timestamp_micros("s").alias("session_start"),
                    F.timestamp_micros("e").alias("session_end"), F.col("posts").cast("bigint")))


def repeated_texts(statuses: DataFrame, min_posts: int = 5) -> DataFrame:
    """Cleaned texts (reposts excluded) used by at least ``min_posts`` posts.

    The hot text of a bot is handled by partial aggregation: the distinct
    author count is computed from (text, author) pairs collapsed map-side."""
    posts = (statuses.where(F.col("retweeted_status").isNull())
             .transform(lambda s: earliest_copy(s, {"user_id": F.col("user.id"),
                                                   "created_at": F.col("created_at"),
                                                   "ft": text.full_text()})))
    # A filter on the cleaned text would clean it again for every condition.
    worded = F.filter(F.array(text.clean_text("ft")), lambda t: t != "")
    cleaned = posts.select("id", "user_id", "created_at", F.explode(worded).alias("tweet"))
    per_author = (cleaned.groupBy("tweet", "user_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("f"), F.max("created_at").alias("l")))
    return (per_author.groupBy("tweet")
            .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("authors"),
                 F.min("f").alias("first_seen"), F.max("l").alias("last_seen"))
            .where(F.col("posts") >= min_posts)
            .select("tweet", F.col("posts").cast("bigint"), F.col("authors").cast("bigint"),
                    "first_seen", "last_seen"))


def _distinct_text_posts(statuses: DataFrame) -> DataFrame:
    return earliest_copy(statuses, {"created_at": F.col("created_at"), "ft": text.full_text()})


def hashtags(col: F.Column) -> F.Column:
    """Distinct lower-cased hashtags of a text, without the ``#``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(col, F.lit("#([A-Za-z0-9_]+)"), 1),
                                        lambda t: F.lower(t)))


def hashtag_counts(statuses: DataFrame) -> DataFrame:
    posts = _distinct_text_posts(statuses)
    return (posts.select(wire.utc_day("created_at").alias("day"), F.explode(hashtags(F.col("ft"))).alias("hashtag"))
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))


def hashtag_pairs(statuses: DataFrame) -> DataFrame:
    """Unordered pairs of hashtags used together in a post, with post counts.
    Pairs are formed inside each post's own short tag list."""
    posts = _distinct_text_posts(statuses).select(F.array_sort(hashtags(F.col("ft"))).alias("tags"))
    n = F.size("tags")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice("tags", i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")))))
    return (posts.where(n >= 2).select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("posts")))


def url_hosts(statuses: DataFrame) -> DataFrame:
    """Host names that posts link to: posts with a link to it and total links."""
    posts = _distinct_text_posts(statuses)
    links = F.regexp_extract_all(F.col("ft"), F.lit(r"(https?://\S*)"), 1)
    hosts = F.transform(links, lambda u: F.lower(F.regexp_replace(
        F.regexp_extract(u, r"^https?://([^/?#]*)", 1), r":[0-9]*$", "")))
    per_post = posts.select(F.filter(hosts, lambda h: h != "").alias("hosts"))
    counted = per_post.select(F.explode(F.transform(
        F.array_distinct("hosts"),
        lambda h: F.struct(h.alias("host"), F.size(F.filter("hosts", lambda x: x == h)).alias("n")))).alias("h"))
    return (counted.groupBy(F.col("h.host").alias("host"))
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("h.n").cast("bigint").alias("links")))


def language_mix(statuses: DataFrame) -> DataFrame:
    tag = F.lower(F.trim(F.col("lang")))
    # Each id counts once, on the day and language of its earliest copy; among
    # copies at that time a set tag wins over a missing one.
    order = F.struct("created_at", F.col("lang").isNull(), "lang")
    posts = statuses.groupBy("id").agg(F.min("created_at").alias("created_at"),
                                       F.min_by("lang", order).alias("lang"))
    return (posts.select(wire.utc_day("created_at").alias("day"),
                         F.when(tag.isNull() | (tag == ""), F.lit("unknown")).otherwise(tag).alias("lang_tag"))
            .groupBy("day", "lang_tag").agg(F.count(F.lit(1)).alias("posts")))


def repost_cascades(statuses: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """How many reposts each post drew, by how many authors, and how soon half of them had been made.

    A repost made at several times (delivered again) counts at the earliest.  The halfway date is an order statistic,
    found by refining a histogram: counts per bucket of time show which one holds it, and only
    that bucket's dates are ordered.  So the reposts of one post are counted where they lie, and no task gets them all."""
    rows = statuses.select(F.col("retweeted_status.id").alias("original_id"), "id", "created_at", F.col("user.id").alias("author")).where(
        F.col("original_id").isNotNull())
    dates = (rows.groupBy("original_id", "id").agg(F.min("created_at").alias("date"))
             .groupBy("original_id", "date").agg(F.count(F.lit(1)).alias("n")))
    bucket = F.floor(F.unix_seconds("date") / bucket_seconds).alias("bucket")
    histogram = dates.groupBy("original_id", bucket).agg(
        F.sum("n").alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    post = Window.partitionBy("original_id")
    counted = histogram.select("original_id", "bucket", "n", F.sum("n").over(post.orderBy("bucket")).alias("upto"), F.sum("n").over(post).alias("reposts"),
                               F.min("first").over(post).alias("first_repost"), F.max("last").over(post).alias("last_repost"))
    # The bucket in which the count reaches half, and how many of its reposts that takes.
    missing = F.ceil(F.col("reposts") / 2) - (F.col("upto") - F.col("n"))
    halfway = counted.withColumn("missing", missing).where((F.col("missing") > 0) & (F.col("missing") <= F.col("n"))).drop("n", "upto")
    inside = Window.partitionBy("original_id", "bucket").orderBy("date")
    half = (dates.select("original_id", "date", "n", bucket).join(halfway, ["original_id", "bucket"])
            .withColumn("upto", F.sum("n").over(inside)).where(F.col("upto") >= F.col("missing"))
            .groupBy("original_id", "reposts", "first_repost", "last_repost").agg(F.min("date").alias("half")))
    authors = rows.select("original_id", "author").distinct().groupBy("original_id").agg(F.count("author").alias("authors"))
    return half.join(authors, "original_id").select(
        "original_id", "reposts", "authors", "first_repost", "last_repost",
        ((F.unix_micros("half") - F.unix_micros("first_repost")) / 1e6).alias("half_seconds"))


def brand_switches(statuses: DataFrame) -> DataFrame:
    """Weeks in which an author's main brand is another than in the latest week before that had one.

    Takes the producer's posts, one per id.  Weeks start on Monday, UTC.  A week in which the leading brands tie has no
    main brand and is passed over.  Posts collapse to counts per author, week and brand before authors are looked at."""
    posts = first_posts(in_scope(statuses), F.col("user.id")).where(F.col("user_id").isNotNull())
    day = wire.utc_day("created_at")
    counts = (posts.groupBy("user_id", F.date_sub(day, F.weekday(day)).alias("week"), brands.classify_brand("words").alias("brand"))
              .agg(F.count(F.lit(1)).alias("n")))
    weeks = counts.groupBy("user_id", "week").agg(
        F.sum("n").alias("posts"), F.max("n").alias("most"), F.max_by("brand", "n").alias("brand"), F.collect_list("n").alias("all"))
    settled = weeks.where(F.size(F.filter("all", lambda n: n == F.col("most"))) == 1)
    before = Window.partitionBy("user_id").orderBy("week")
    return (settled.select("user_id", "week", F.col("brand").alias("to_brand"), "posts", *[
                F.lag(c).over(before).alias(f"from_{c}") for c in ("week", "brand", "posts")])
            .where(F.col("to_brand") != F.col("from_brand")))
