"""Enrichment: clean text, brand, sentiment and word-cloud terms for each post.

The input is any frame with ``post_id``, ``date``, ``raw_tweet`` and
``favourites_count``; the output adds ``tweet``, ``classify``, ``predict``,
``nor_predict``, ``label`` and ``Wordcloud`` in the stored order.  Everything
is a native column expression: the transform is narrow (no shuffle) and is the
same for a table and for a stream.

The sentiment scorer is pluggable.  ``lexicon_scorer`` is the native stand-in
that counts lexicon words; ``postlens.operators.model`` supplies a batched
model scorer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import brands, rules, scoring, terms, text
from postlens.sources.schemas import ENRICHED_COLUMNS
from postlens.sources.wordlists import Lexicon

# A scorer maps a frame holding ``tweet`` (cleaned text) to the same frame
# with a ``logits`` column added.
Scorer = Callable[[DataFrame], DataFrame]


def lexicon_hits(tok: Column, lex: Lexicon) -> tuple[Column, Column]:
    """Counts of negative and positive lexicon words among the tokens."""
    return scoring.count_in(tok, lex.of("negative")), scoring.count_in(tok, lex.of("positive"))


def lexicon_scorer(lex: Lexicon) -> Scorer:
    """Stand-in two-class scorer: logits ``[neg_hits, pos_hits]`` of cleaned text.
    It ignores negation and is not a trained model."""
    def score(df: DataFrame) -> DataFrame:
        neg, pos = lexicon_hits(text.tokens("tweet"), lex)
        return df.withColumn("logits", F.when(F.col("tweet").isNotNull(),
                                              F.array(neg.cast("double"), pos.cast("double"))))
    return score


def lexicon_sentiment(df: DataFrame, text_col: Column, lex: Lexicon, keep: list[str]) -> DataFrame:
    """neg_hits, pos_hits, predict, label and nor_predict of cleaned ``text_col``."""
    cleaned = df.select(*keep, text.clean_text(text_col).alias("_clean"))
    tok = text.tokens("_clean")
    neg, pos = lexicon_hits(tok, lex)
    hits = cleaned.select(*keep, neg.alias("neg_hits"), pos.alias("pos_hits"))
    logits = F.when(F.col("neg_hits").isNotNull(),
                    F.array(F.col("neg_hits").cast("double"), F.col("pos_hits").cast("double")))
    sc = scoring.score_columns(logits)
    return hits.select(*keep, "neg_hits", "pos_hits", sc["predict"].alias("predict"),
                       sc["label"].alias("label"), sc["nor_predict"].alias("nor_predict"))


def wordcloud_of(cleaned: Column, lex: Lexicon) -> Column:
    return terms.wordcloud(terms.adjectives(cleaned, lex.of("adjective")), terms.products(cleaned))


def enrich(posts: DataFrame, lex: Lexicon, scorer: Scorer | None = None,
           carry: tuple[str, ...] = ()) -> DataFrame:
    """Add cleaned text, brand, sentiment and terms to raw posts (standard rules).
    Columns named in ``carry`` pass through after the enriched columns."""
    scorer = scorer or lexicon_scorer(lex)
    base = posts.select(
        "post_id", "date", "raw_tweet", "favourites_count", *carry,
        text.clean_text("raw_tweet").alias("tweet"),
        brands.classify_brand("raw_tweet").alias("classify"),
    )
    scored = scorer(base)
    sc = scoring.score_columns(F.col("logits"))
    return scored.select(
        "post_id", "date", "raw_tweet", "tweet", "classify",
        sc["predict"].alias("predict"), sc["nor_predict"].alias("nor_predict"), sc["label"].alias("label"),
        "favourites_count",
        wordcloud_of(F.col("tweet"), lex).alias("Wordcloud"),
        *carry,
    )


def enrich_compat(posts: DataFrame, lex: Lexicon, scorer: Scorer | None = None) -> DataFrame:
    """Enrichment with the original quirks: compatibility cleaning and the substring
    brand rule.  Terms are matched by substring, as originally."""
    scorer = scorer or lexicon_scorer(lex)
    base = posts.select(
        "post_id", "date", "raw_tweet", "favourites_count",
        text.clean_text_compat("raw_tweet").alias("tweet"),
        brands.classify_brand_compat("raw_tweet").alias("classify"),
    )
    scored = scorer(base)
    sc = scoring.score_columns(F.col("logits"))
    low = F.col("tweet")
    product_hits = F.filter(F.array(*[F.lit(t) for t in sorted(set(rules.PRODUCT_TERMS))]),
                            lambda t: low.contains(t))
    adj = terms.adjectives(low, lex.of("adjective"))
    return scored.select(
        "post_id", "date", "raw_tweet", "tweet", "classify",
        sc["predict"].alias("predict"), sc["nor_predict"].alias("nor_predict"), sc["label"].alias("label"),
        "favourites_count",
        F.when(low.isNotNull(), terms.wordcloud(adj, product_hits)).alias("Wordcloud"),
    ).select(*ENRICHED_COLUMNS)


def statuses_as_posts(statuses: DataFrame) -> DataFrame:
    """In-scope statuses as raw posts, one per id: fields of the earliest copy
    and the largest non-null counter of all copies.

    Filtering happens before the id shuffle, and copies collapse map-side in a
    partial aggregation."""
    from postlens.operators.statuses import earliest_copy, in_scope

    return (earliest_copy(in_scope(statuses),
                          {"date": F.col("created_at"), "raw_tweet": text.full_text(), "user_id": F.col("user.id")},
                          {"favourites_count": F.max("user.favourites_count")})
            .select(F.col("id").alias("post_id"), "date", "raw_tweet", "favourites_count", "user_id"))


def enrich_statuses(statuses: DataFrame, lex: Lexicon, with_author: bool = False) -> DataFrame:
    """Enriched posts straight from landed statuses (English, tracked phrase,
    one per id).  ``with_author`` keeps ``user_id`` for author analytics."""
    posts = statuses_as_posts(statuses)
    if with_author:
        return enrich(posts, lex, carry=("user_id",))
    return enrich(posts.drop("user_id"), lex)
