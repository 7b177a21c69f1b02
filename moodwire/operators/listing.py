"""The article listing: one row per dated story, deduplicated by URL for publishing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.dates import utc_date
from moodwire.functions.text import is_non_empty
from moodwire.operators.daily import with_day_as_string
from moodwire.operators.engagement import sentiment_count_aggs
from moodwire.operators.skew import first_per_key

LISTING_COLUMNS = (
    "url",
    "day",
    "author",
    "title",
    "upvotes",
    "sentiment_label",
    "classification_confidence",
)


def daily_articles(classified: DataFrame) -> DataFrame:
    """Return every dated story with its sentiment, excluding the text."""
    return classified.filter(F.col("date_published").isNotNull()).select(
        utc_date("date_published").alias("day"),
        "author",
        "title",
        F.col("score").alias("upvotes"),
        "sentiment_label",
        F.col("sentiment_score").alias("classification_confidence"),
        "url",
    )


def build_listing_candidates(articles: DataFrame) -> DataFrame:
    """Convert daily articles to the published schema, dropping rows with no URL to use as a key."""
    return with_day_as_string(articles.filter(is_non_empty(F.col("url")))).select(
        *LISTING_COLUMNS
    )


def deduplicate_by_url(candidates: DataFrame) -> DataFrame:
    """Keep the latest row per URL, breaking ties by most upvotes and then the other columns."""
    desc_columns = ["day", "upvotes"]
    asc_columns = ["author", "title", "sentiment_label", "classification_confidence"]
    dedup_order = [
        *map(F.desc_nulls_last, desc_columns),
        *map(F.asc_nulls_last, asc_columns),
    ]
    return first_per_key(candidates, ["url"], dedup_order)


def sort_by_day_desc(df: DataFrame) -> DataFrame:
    """Sort a stored table by `day` descending, salting to spread skewed days across tasks."""
    salted = df.withColumn("_salt", F.spark_partition_id())
    return salted.orderBy(F.desc("day"), "_salt").drop("_salt")


def require_day(day: str | None) -> str:
    """Return `day`, raising ValueError if it is None or empty. The format is not validated."""
    if not day:
        raise ValueError("a day is required, like 2025-11-27")
    return day


def get_stats_for_day(published_days: DataFrame, day: str) -> DataFrame:
    """Return the published statistics for one day."""
    return published_days.filter(F.col("day") == require_day(day))


def get_articles_for_day(published_articles: DataFrame, day: str) -> DataFrame:
    """Return the published articles for one day, ordered by URL."""
    return published_articles.filter(F.col("day") == require_day(day)).orderBy("url")


def preview_table(
    df: DataFrame,
    sort_key: str,
    limit: int,
    columns: Sequence[str] | None = None,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return the first `limit` rows by `sort_key` that match the equality `filters`."""
    for name, value in (filters or {}).items():
        df = df.filter(F.col(name) == F.lit(value))
    return df.orderBy(sort_key).limit(limit).select(*(columns or df.columns))


def summarize_published_tables(
    published_days: DataFrame, published_articles: DataFrame
) -> DataFrame:
    """Join each day's published statistics to the article and sentiment counts of its listing."""
    listing_counts = (
        published_articles.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count("*").alias("listed"), *sentiment_count_aggs())
    )
    return published_days.join(listing_counts, "day", "full").fillna(
        0, listing_counts.columns[1:]
    )


def reconcile_listing_counts(classified: DataFrame) -> DataFrame:
    """Reconcile daily article counts with the URL-keyed listing, counting exclusions by reason."""
    url = F.nullif(F.col("url"), F.lit("")).alias("url")
    has_url = F.col("url").isNotNull()
    # After aggregation each URL has at most one row per day, so window partitions stay small.
    daily_url_counts = (
        daily_articles(classified)
        .groupBy(url, "day")
        .count()
        .withColumn(
            "is_last", F.col("day") == F.max("day").over(Window.partitionBy("url"))
        )
    )
    return daily_url_counts.groupBy("day").agg(
        F.sum("count").alias("article_count"),
        F.sum(F.when(has_url, 0).otherwise(F.col("count"))).alias("without_url"),
        F.sum(F.when(has_url, F.col("count") - 1).otherwise(0)).alias(
            "same_day_repeats"
        ),
        F.count_if(has_url & ~F.col("is_last")).alias("moved_later"),
        F.count_if(has_url & F.col("is_last")).alias("listed"),
    )
