"""Top-N rankings of daily articles, sentiment terms and trending title words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.text import is_non_empty, words
from moodwire.operators.engagement import (
    filter_dated_stories,
    filter_polar_sentiment,
    sentiment_count_aggs,
)
from moodwire.operators.skew import first_per_key, top_n_per_key
from moodwire.schemas import POLAR_LABELS, OPTIMISTIC, PESSIMISTIC

LOOKBACK_DAYS = 7


def top_articles_per_day(classified: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each day's optimistic and pessimistic articles by upvotes, deduplicated by URL."""
    candidates = filter_dated_stories(filter_polar_sentiment(classified)).filter(
        F.col("score").isNotNull() & is_non_empty(F.col("url"))
    )
    group_keys = ["day", "sentiment_label"]
    order_by = [F.desc("score"), F.asc("id"), F.asc("url"), F.asc_nulls_last("title")]
    ranked = top_n_per_key(
        first_per_key(candidates, [*group_keys, "url"], order_by),
        group_keys,
        order_by,
        limit,
    )
    return ranked.select(
        *group_keys, "place", "id", "url", "title", F.col("score").alias("upvotes")
    )


def count_rows_per_word(classified: DataFrame) -> DataFrame:
    """Count the optimistic and pessimistic rows containing each `word` (document frequency)."""
    word = F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    return (
        filter_polar_sentiment(classified)
        .select("sentiment_label", word)
        .groupBy("word")
        .agg(*sentiment_count_aggs())
    )


def rank_sentiment_terms(
    classified: DataFrame, limit: int = 50, min_rows: int = 20
) -> DataFrame:
    """Rank the words for each sentiment label by smoothed lift over the opposite label."""
    totals = filter_polar_sentiment(classified).agg(*sentiment_count_aggs()).first()

    def build_label_stats(label: str, other_label: str) -> Column:
        return F.struct(
            F.lit(label).alias("sentiment_label"),
            F.col(label).alias("own_rows"),
            F.col(other_label).alias("other_rows"),
            F.lit((totals[other_label] + 2) / (totals[label] + 2)).alias("imbalance"),
        )

    # Use a single division so equal fractions produce identical doubles and tie in the ranking.
    odds = (F.col("own_rows") + 1) / (F.col("other_rows") + 1)
    candidates = (
        count_rows_per_word(classified)
        .filter(F.col(OPTIMISTIC) + F.col(PESSIMISTIC) >= min_rows)
        .select(
            "word",
            F.inline(
                F.array(
                    build_label_stats(*POLAR_LABELS),
                    build_label_stats(*reversed(POLAR_LABELS)),
                )
            ),
        )
    )
    ranked = top_n_per_key(
        candidates, ["sentiment_label"], [odds.desc(), F.asc("word")], limit
    )
    lift = (odds * F.col("imbalance")).alias("lift")
    return ranked.select(
        "sentiment_label", "place", "word", "own_rows", "other_rows", lift
    )


def trending_title_words(
    classified: DataFrame, limit: int = 10, min_stories: int = 2
) -> DataFrame:
    """Rank each day's title words by their story count relative to the previous seven days."""
    daily_counts = (
        filter_dated_stories(classified)
        .select("id", "day", F.explode(words(F.col("title"))).alias("word"))
        .groupBy("day", "word")
        .agg(F.count_distinct("id").alias("stories"))
    )
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    surge = LOOKBACK_DAYS * F.col("stories") / (F.col("prior_stories") + LOOKBACK_DAYS)
    candidates = (
        daily_counts.withColumn("prior_stories", F.sum("stories").over(lookback_window))
        .fillna({"prior_stories": 0})
        .filter(F.col("stories") >= min_stories)
        .withColumn("surge", surge)
    )
    order_by = [F.desc("surge"), F.desc("stories"), F.asc("word")]
    ranked = top_n_per_key(candidates, ["day"], order_by, limit)
    return ranked.select("day", "place", "word", "stories", "prior_stories", "surge")
