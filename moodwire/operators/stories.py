"""Filter collected stories for classification, deduplicate versions and count them by stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import from_epoch
from moodwire.operators.items import is_story
from moodwire.operators.skew import first_per_key

# Shorter texts are more likely to be cookie notices or error pages than articles.
MIN_TEXT_LENGTH = 101


def is_classifiable() -> Column:
    """Return whether a raw story's untrimmed text is long enough to classify."""
    return is_story() & (F.length("text") >= MIN_TEXT_LENGTH)


def normalize_stories(raw_stories: DataFrame) -> DataFrame:
    """Map raw stories to the classified table's schema, excluding the sentiment columns."""
    return raw_stories.select(
        "id",
        F.col("posted_by").alias("author"),
        from_epoch(F.col("unix_time")).alias("date_published"),
        "title",
        "url",
        "text",
        "score",
        "descendants",
        F.coalesce("kids", F.array()).alias("kids"),
    )


def get_eligible_stories(raw_stories: DataFrame) -> DataFrame:
    """Filter to classifiable stories and normalize them."""
    return normalize_stories(raw_stories.filter(is_classifiable()))


def split_by_scrape_time(
    raw_stories: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split stories into those scraped before `cutoff` (an ISO date or timestamp) and the rest."""
    is_before_cutoff = (F.col("scraped_at") < cutoff).eqNullSafe(True)
    return raw_stories.filter(is_before_cutoff), raw_stories.filter(~is_before_cutoff)


def get_latest_versions(raw_stories: DataFrame) -> DataFrame:
    """Return the most recently scraped row for each ID, with its number of `versions`."""
    desc_columns = ["scraped_at", "score", "descendants"]
    asc_columns = ["posted_by", "unix_time", "title", "url", "text"]
    order_by = [
        *map(F.desc_nulls_last, desc_columns),
        *map(F.asc_nulls_last, asc_columns),
    ]
    latest = first_per_key(raw_stories, ["id"], order_by).select(
        "id", *desc_columns, *asc_columns
    )
    return latest.join(
        raw_stories.groupBy("id").agg(F.count("*").alias("versions")), "id"
    )


def get_most_confident_labels(classified: DataFrame) -> DataFrame:
    """Return the highest-confidence `sentiment_label` for each `id`."""
    order_by = [F.desc("sentiment_score"), F.asc("sentiment_label")]
    return first_per_key(classified, ["id"], order_by).select("id", "sentiment_label")


def stage_counts(raw_stories: DataFrame, classified: DataFrame) -> DataFrame:
    """Count rows and distinct IDs at each pipeline stage: collected, eligible and classified."""
    story_counts = raw_stories.groupBy("id").agg(
        F.count("*").alias("collected"), F.count_if(is_classifiable()).alias("eligible")
    )
    classified_ids = classified.select("id", F.lit(True).alias("labelled")).distinct()
    story_stages = story_counts.join(classified_ids, "id", "left").withColumn(
        "classified", F.when(F.col("labelled"), F.col("eligible"))
    )
    stage_totals = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(stage), F.lit(0)).alias("row_count"),
            F.count_if(F.col(stage) > 0).alias("story_count"),
        )
        for stage in ("collected", "eligible", "classified")
    ]
    return story_stages.agg(F.array(*stage_totals).alias("stages")).select(
        F.inline("stages")
    )
