"""Brand analytics over enriched posts.

Every report aggregates first (``groupBy`` with map-side partial aggregation)
and applies window functions only to the small aggregated table, whose size
is bounded by brands x time buckets or days x terms, never by posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import brands, rules, scoring, wire
from postlens.functions.text import full_text
from postlens.operators.enrich import lexicon_sentiment
from postlens.operators.statuses import first_posts, in_scope, language_filter, track_filter
from postlens.sources.wordlists import Lexicon
from postlens.workspace import cut_lineage


def _signed() -> F.Column:
    return scoring.signed_sentiment("nor_predict", "label")


def sentiment_hourly(enriched: DataFrame) -> DataFrame:
    """Posts by label and mean signed confidence per brand and UTC hour of creation."""
    return (enriched.groupBy(F.col("classify").alias("brand"), wire.utc_hour("date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("label") == "Pos", 1)).alias("pos_posts"),
                 F.count(F.when(F.col("label") == "Neg", 1)).alias("neg_posts"),
                 F.avg(_signed()).alias("mean_signed"),
                 F.avg("predict").alias("mean_predict")))


def share_daily(enriched: DataFrame) -> DataFrame:
    """Each brand's share of the day's enriched posts."""
    counts = (enriched.groupBy(wire.utc_day("date").alias("day"), F.col("classify").alias("brand"))
              .agg(F.count(F.lit(1)).alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return counts.select("day", "brand", "posts", (F.col("posts") / day_total).alias("share"))


def _term_day_counts(enriched: DataFrame, *keys: str) -> DataFrame:
    exploded = enriched.select(*keys, wire.utc_day("date").alias("day"),
                               F.explode(F.array_distinct("Wordcloud")).alias("term"))
    return exploded.groupBy(*keys, "day", "term").agg(F.count(F.lit(1)).alias("posts"))


def top_terms(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms held by most posts per brand and day, ties by term."""
    counts = _term_day_counts(enriched.withColumnRenamed("classify", "brand"), "brand")
    w = Window.partitionBy("brand", "day").orderBy(F.desc("posts"), F.asc("term"))
    return (counts.select("brand", "day", F.row_number().over(w).alias("rank"), "term", "posts")
            .where(F.col("rank") <= k)
            .select("brand", "day", F.col("rank").cast("int"), "term", "posts"))


def trending(enriched: DataFrame, k: int = 10, min_posts: int = 5) -> DataFrame:
    """Terms that rose most against the previous day, scored (posts+1)/(prev+1)."""
    counts = _term_day_counts(enriched)
    prev = counts.select(F.date_add("day", 1).alias("day"), "term", F.col("posts").alias("posts_prev"))
    joined = (counts.where(F.col("posts") >= min_posts)
              .join(prev, ["day", "term"], "left")
              .select("day", "term", "posts", F.coalesce("posts_prev", F.lit(0)).cast("bigint").alias("posts_prev")))
    scored = joined.withColumn("score", (F.col("posts") + 1) / (F.col("posts_prev") + 1))
    w = Window.partitionBy("day").orderBy(F.desc("score"), F.desc("posts"), F.asc("term"))
    return (scored.select("day", F.row_number().over(w).cast("int").alias("rank"), "term", "posts",
                          "posts_prev", "score")
            .where(F.col("rank") <= k))


def product_mentions_daily(enriched: DataFrame) -> DataFrame:
    """Posts per UTC day and product term, nested terms counted separately."""
    products = set(rules.PRODUCT_TERMS)
    exploded = enriched.select(wire.utc_day("date").alias("day"),
                               F.explode(F.filter(F.array_distinct("Wordcloud"),
                                                  lambda t: t.isin(sorted(products)))).alias("product"))
    return exploded.groupBy("day", "product").agg(F.count(F.lit(1)).alias("posts"))


def cross_brand_daily(enriched: DataFrame) -> DataFrame:
    """Daily count and mean signed sentiment of posts naming both brands."""
    both = (brands.mentions_any("raw_tweet", rules.APPLE_KEYWORDS)
            & brands.mentions_any("raw_tweet", rules.SAMSUNG_KEYWORDS))
    return (enriched.where(both)
            .groupBy(wire.utc_day("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(_signed()).alias("mean_signed")))


def emoji_usage(enriched: DataFrame, symbols: dict[str, list[str]]) -> DataFrame:
    """Occurrences of emoticons (whole white-space tokens) and emoji (anywhere,
    non-overlapping) per brand and kind, with the number of posts using them."""
    raw = F.col("raw_tweet")
    toks = F.split(raw, r"\s+")
    per_kind = []
    for kind in sorted(symbols):
        terms = symbols[kind]
        if not terms:
            continue
        if kind.startswith("emoticon"):
            n = F.size(F.filter(toks, lambda t: t.isin(terms)))
        else:
            n = F.lit(0)
            for t in terms:
                n = n + F.floor((F.length(raw) - F.length(F.replace(raw, F.lit(t), F.lit("")))) / F.length(F.lit(t)))
        per_kind.append(F.struct(F.lit(kind).alias("kind"), n.cast("bigint").alias("n")))
    exploded = (enriched.where(raw.isNotNull())
                .select(F.col("classify").alias("brand"), F.explode(F.array(*per_kind)).alias("k"))
                .where(F.col("k.n") > 0))
    return (exploded.groupBy("brand", F.col("k.kind").alias("kind"))
            .agg(F.sum("k.n").alias("occurrences"), F.count(F.lit(1)).alias("posts")))


def posting_rate_spikes(enriched: DataFrame, window_seconds: int = 300, history: int = 12,
                        min_posts: int = 10, factor: float = 3.0) -> DataFrame:
    """Windows where a brand's post count reaches ``factor`` times its mean over
    the previous ``history`` windows (empty windows count as zero)."""
    counts = (enriched.groupBy(F.col("classify").alias("brand"),
                               F.floor(F.unix_seconds("date") / window_seconds).alias("w"))
              .agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("brand").orderBy("w").rangeBetween(-history, -1)
    base = counts.withColumn("baseline", F.coalesce(F.sum("posts").over(w), F.lit(0)) / F.lit(float(history)))
    return (base.where((F.col("posts") >= min_posts) & (F.col("posts") >= factor * F.col("baseline")))
            .select("brand", F.timestamp_seconds(F.col("w") * window_seconds).alias("window_start"),
                    "posts", "baseline"))


def sentiment_shift_alerts(hourly: DataFrame, min_posts: int = 20, min_history: int = 100,
                           drop: float = 0.15) -> DataFrame:
    """Hours where a brand's positive share falls ``drop`` below its previous 24 hours."""
    secs = F.unix_seconds("hour")
    w = Window.partitionBy("brand").orderBy(secs).rangeBetween(-24 * 3600, -1)
    base = hourly.select("brand", "hour", "posts", "pos_posts",
                         F.sum("pos_posts").over(w).alias("hist_pos"),
                         F.sum("posts").over(w).alias("hist_posts"))
    out = base.select(
        "brand", "hour", "posts",
        (F.col("pos_posts") / F.col("posts")).alias("pos_share"),
        F.when(F.col("hist_posts") >= min_history, F.col("hist_pos") / F.col("hist_posts")).alias("baseline"))
    out = out.where((F.col("posts") >= min_posts) & F.col("baseline").isNotNull()
                    & (F.col("pos_share") <= F.col("baseline") - drop))
    return out.select("brand", "hour", "posts", "pos_share", "baseline",
                      (F.col("baseline") - F.col("pos_share")).alias("drop"))


def sentiment_alert_drivers(enriched: DataFrame) -> DataFrame:
    """Terms that negative posts use more in an alert's hour than in the 24 hours before.

    Posts are read once, into counts per brand, hour and term; the row without a term counts all posts of
    the hour.  Alerts and both shares come from these counts, so each alert meets 25 small hours, not the posts."""
    negative = F.col("label") == "Neg"
    counts = cut_lineage(
        enriched.select(F.col("classify").alias("brand"), wire.utc_hour("date").alias("hour"), negative.alias("negative"), (F.col("label") == "Pos").alias("positive"),
                        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.when(negative, F.array_distinct("Wordcloud")).otherwise(F.array()))).alias("term"))
        .groupBy("brand", "hour", "term").agg(F.count(F.lit(1)).alias("posts"), F.count_if("negative").alias("neg_posts"), F.count_if("positive").alias("pos_posts")))
    alerts = sentiment_shift_alerts(counts.where(F.col("term").isNull()))
    hours = alerts.select("brand", F.col("hour").alias("alert"), F.explode(F.sequence(F.lit(0), F.lit(24))).alias("back")).withColumn(
        "hour", F.timestamp_seconds(F.unix_seconds("alert") - 3600 * F.col("back")))
    now, before = (F.sum(F.when(c, F.col("neg_posts")).otherwise(0)) for c in (F.col("back") == 0, F.col("back") > 0))
    terms = counts.join(hours, ["brand", "hour"]).groupBy("brand", "alert", "term").agg(now.alias("now"), before.alias("before"))
    every = terms.where(F.col("term").isNull()).select("brand", "alert", F.col("now").alias("all_now"), F.col("before").alias("all_before"))
    shares = terms.where(F.col("term").isNotNull() & (F.col("now") > 0)).join(every, ["brand", "alert"]).select(
        "brand", F.col("alert").alias("hour"), "term", F.col("now").alias("neg_posts"), (F.col("now") / F.col("all_now")).alias("share"),
        F.when(F.col("all_before") > 0, F.col("before") / F.col("all_before")).otherwise(F.lit(0.0)).alias("share_before"))
    return shares.where(F.col("share") > F.col("share_before"))


def author_sentiment_profile(enriched_with_author: DataFrame) -> DataFrame:
    """Per author: posts, positive share, mean signed sentiment and top brand."""
    per_brand = (enriched_with_author
                 .groupBy("user_id", "classify")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("label") == "Pos", 1)).alias("pos"),
                      F.sum(_signed()).alias("signed_sum"),
                      F.count(_signed()).alias("signed_n")))
    # Most posts first, then brand ascending: max over (n, reversed brand order).
    return (per_brand.groupBy("user_id")
            .agg(F.sum("n").alias("posts"),
                 (F.sum("pos") / F.sum("n")).alias("pos_share"),
                 (F.sum("signed_sum") / F.sum("signed_n")).alias("mean_signed"),
                 F.min_by("classify", F.struct(-F.col("n"), F.col("classify"))).alias("top_brand"))
            .select("user_id", F.col("posts").cast("bigint"), "pos_share", "mean_signed", "top_brand"))


def sentiment_by_language(statuses: DataFrame, lex: Lexicon) -> DataFrame:
    """Daily sentiment of posts about tracked products per brand and language tag, in all languages.

    Shows what a feed of English posts leaves out.  ``no_hit_posts`` counts posts without any word of the
    lexicon, which says little about languages that it does not cover."""
    tag = F.coalesce(F.nullif(F.lower(F.trim("lang")), F.lit("")), F.lit("unknown"))
    posts = first_posts(track_filter(statuses), tag).select(
        "words", wire.utc_day("created_at").alias("day"), tag.alias("lang_tag"), brands.classify_brand("words").alias("brand"))
    scored = lexicon_sentiment(posts, F.col("words"), lex, ["day", "brand", "lang_tag"])
    counts = scored.groupBy("day", "brand", "lang_tag").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("label") == "Pos").alias("pos_posts"), F.count_if(F.col("label") == "Neg").alias("neg_posts"),
        F.count_if(F.col("neg_hits") + F.col("pos_hits") == 0).alias("no_hit_posts"), F.avg(_signed()).alias("mean_signed"))
    return counts.select("day", "brand", "lang_tag", "posts", (F.col("posts") / F.sum("posts").over(Window.partitionBy("day", "brand"))).alias("share"),
                         "pos_posts", "neg_posts", "no_hit_posts", "mean_signed")


def sentiment_gap(statuses: DataFrame, lex: Lexicon) -> DataFrame:
    """Daily gap between the mean sentiment of Apple and Samsung posts, with a 95% margin.

    An author's posts are no independent opinions, so the margin adds up how far each author pulls the gap from where it
    would be without them.  Posts without an author count as one author each."""
    posts = first_posts(in_scope(statuses), F.col("user.id")).select(
        "words", wire.utc_day("created_at").alias("day"), brands.classify_brand("words").alias("brand"),
        F.coalesce(F.col("user_id").cast("string"), F.concat(F.lit("post "), F.col("id").cast("string"))).alias("author")).where(
        F.col("brand").isin("apple", "samsung"))
    by_author = (lexicon_sentiment(posts, F.col("words"), lex, ["day", "brand", "author"]).groupBy("day", "brand", "author")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(_signed()).alias("s")))
    of = lambda brand, value: F.sum(F.when(F.col("brand") == brand, value).otherwise(0))
    days = by_author.groupBy("day").agg(*[of(b, F.col(c)).alias(f"{b}_{name}") for b in ("apple", "samsung") for c, name in (("n", "posts"), ("s", "sum"))],
                                        *[of(b, F.lit(1)).alias(f"{b}_authors") for b in ("apple", "samsung")]).where("apple_posts > 0 AND samsung_posts > 0")
    mean = {b: F.col(f"{b}_sum") / F.col(f"{b}_posts") for b in ("apple", "samsung")}
    pull = lambda brand: (F.col("s") - F.col("n") * mean[brand]) / F.col(f"{brand}_posts")
    pulls = (by_author.join(days, "day").groupBy("day", "author")
             .agg(F.sum(F.when(F.col("brand") == "apple", pull("apple")).otherwise(-pull("samsung"))).alias("pull"))
             .groupBy("day").agg(F.sum(F.col("pull") * F.col("pull")).alias("squares")))
    margin = F.when((F.col("apple_authors") > 1) & (F.col("samsung_authors") > 1), 1.96 * F.sqrt("squares"))
    return days.join(pulls, "day").select("day", "apple_posts", "samsung_posts", (mean["apple"] - mean["samsung"]).alias("gap"), margin.alias("margin"))


def quote_reactions(statuses: DataFrame, lex: Lexicon) -> DataFrame:
    """How the people who quote a post feel, against the mood of the post itself: many quotes ``against`` it are a backlash."""
    quoted = F.col("quoted_status.id")
    rows = language_filter(statuses).where(quoted.isNotNull()).select(
        quoted.alias("quoted_id"), "id", "created_at", full_text().alias("words"),
        F.coalesce("quoted_status.extended_tweet.full_text", "quoted_status.text", F.lit("")).alias("quoted_tweet"))
    # Both are partial aggregations, so a post that everyone quotes fills no task.
    quotes = rows.groupBy("quoted_id", "id").agg(F.min_by("words", F.struct("created_at", F.col("words").isNull(), "words")).alias("words"))
    originals = rows.groupBy("quoted_id").agg(F.min(F.struct(-F.length("quoted_tweet"), "quoted_tweet"))["quoted_tweet"].alias("quoted_tweet"))

    def with_mood(texts: DataFrame, column: str, keep: list[str]) -> DataFrame:
        lead = F.coalesce(F.col("pos_hits") - F.col("neg_hits"), F.lit(0))
        return lexicon_sentiment(texts, F.col(column), lex, keep).select(
            *keep, F.when(lead > 0, "positive").when(lead < 0, "negative").otherwise("neutral").alias("mood"))

    counts = with_mood(quotes, "words", ["quoted_id"]).groupBy("quoted_id").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("mood") == "positive").alias("pos_quotes"), F.count_if(F.col("mood") == "negative").alias("neg_quotes"))
    against = F.when(F.col("mood") == "positive", F.col("neg_quotes")).when(F.col("mood") == "negative", F.col("pos_quotes")).otherwise(0)
    return with_mood(originals, "quoted_tweet", ["quoted_id", "quoted_tweet"]).join(counts, "quoted_id").select(
        "quoted_id", "quoted_tweet", "mood", "quotes", "pos_quotes", "neg_quotes", against.cast("bigint").alias("against"))
