"""Daily stats: article count, average upvotes and average comments per publication day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import utc_date

METRICS = ("upvotes", "comments")
DRIFT_TOLERANCE = 1e-6

# Per-day aggregates from `daily_sums`. Unlike averages, these can be added and subtracted exactly.
SUM_COLUMNS = (
    "article_count",
    "upvotes_sum",
    "upvotes_count",
    "comments_sum",
    "comments_count",
)

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def select_article_metrics(stories: DataFrame) -> DataFrame:
    """Select (`day`, `upvotes`, `comments`) from stories that have a publication date."""
    return stories.filter(F.col("date_published").isNotNull()).select(
        utc_date("date_published").alias("day"),
        F.col("score").alias("upvotes"),
        F.col("descendants").alias("comments"),
    )


def daily_stats(classified: DataFrame) -> DataFrame:
    """Compute daily stats over all dated rows, regardless of label. Averages ignore nulls."""
    avg_columns = (F.avg(metric).alias(f"avg_{metric}") for metric in METRICS)
    per_day = select_article_metrics(classified).groupBy("day")
    return per_day.agg(F.count("*").alias("article_count"), *avg_columns)


def with_day_as_string(df: DataFrame) -> DataFrame:
    """Cast `day` to a string such as `2025-12-05` to match the published tables."""
    return df.withColumn("day", F.col("day").cast("string"))


def daily_sums(articles: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Aggregate (`day`, `upvotes`, `comments`) into `SUM_COLUMNS`; `sign` -1 retracts a row."""
    sign = F.lit(sign)
    totals = [F.sum(sign).alias("article_count")]
    for metric in METRICS:
        value = F.coalesce(metric, F.lit(0)).cast(_EXACT_DECIMAL_TYPE)
        totals.append(
            F.sum(F.when(sign < 0, -value).otherwise(value)).alias(f"{metric}_sum")
        )
        totals.append(
            F.sum(sign * F.col(metric).isNotNull().cast("int")).alias(f"{metric}_count")
        )
    return articles.groupBy("day").agg(*totals)


def add_stored_sums(deltas: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored sums to each changed day's deltas, preserving other stored columns."""
    previous = stored.withColumnsRenamed(
        {name: f"stored_{name}" for name in SUM_COLUMNS}
    )
    totals = {
        name: F.col(name) + F.coalesce(f"stored_{name}", F.lit(0))
        for name in SUM_COLUMNS
    }
    updated = deltas.join(previous, "day", "left").withColumns(totals)
    return updated.drop(*(f"stored_{name}" for name in SUM_COLUMNS))


def avg_columns_from_sums() -> list[Column]:
    """Return expressions that compute `avg_upvotes` and `avg_comments` from the sum columns."""
    return [
        F.try_divide(F.col(f"{name}_sum").cast("double"), f"{name}_count").alias(
            f"avg_{name}"
        )
        for name in METRICS
    ]


def stats_from_sums(sums: DataFrame) -> DataFrame:
    """Convert sums to daily stats, excluding days whose articles have all been retracted."""
    return sums.filter(F.col("article_count") > 0).select(
        "day", "article_count", *avg_columns_from_sums()
    )


def update_stats_incrementally(
    published: DataFrame, sums: DataFrame, whole_table: bool = False
) -> DataFrame:
    """Merge the sums for new articles into the published stats without rescanning history.

    Published rows do not store non-null counts, so each average is weighted by the article count
    and missing values are treated as 0. Only days with new articles are returned unless
    `whole_table` is true.
    """
    new_sums = sums.withColumnRenamed("article_count", "added")
    previous_count = F.coalesce("article_count", F.lit(0))
    total_count = previous_count + F.coalesce("added", F.lit(0))

    def update_average(metric: str) -> Column:
        name = f"avg_{metric}"
        total = F.coalesce(name, F.lit(0.0)) * previous_count + F.col(
            f"{metric}_sum"
        ).cast("double")
        updated = F.when(F.col("added").isNotNull(), F.try_divide(total, total_count))
        return updated.otherwise(F.col(name)).alias(name)

    joined = new_sums.join(published, "day", "full" if whole_table else "left")
    return joined.select(
        "day", total_count.alias("article_count"), *map(update_average, METRICS)
    )


def merge_daily_stats(published: DataFrame, stories: DataFrame) -> DataFrame:
    """Merge a batch of new stories into the published stats and return the full table."""
    sums = with_day_as_string(daily_sums(select_article_metrics(stories)))
    return update_stats_incrementally(published, sums, whole_table=True)


def compute_stats_drift(classified: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile each day's published stats against a full recomputation.

    `status` is `match`, `drift`, `unpublished` (no published row) or `orphan` (no stories).
    """

    def prefix_columns(stats: DataFrame, prefix: str) -> DataFrame:
        avg_renames = {f"avg_{metric}": f"{prefix}_avg_{metric}" for metric in METRICS}
        return stats.withColumnsRenamed(
            {"article_count": f"{prefix}_count", **avg_renames}
        )

    is_match = F.col("batch_count") == F.col("published_count")
    avg_columns = []
    for metric in METRICS:
        batch_avg = F.col(f"batch_avg_{metric}")
        published_avg = F.col(f"published_avg_{metric}")
        is_match &= batch_avg.eqNullSafe(published_avg) | (
            F.abs(batch_avg - published_avg) <= DRIFT_TOLERANCE
        )
        avg_columns += [batch_avg, published_avg]
    status = (
        F.when(F.col("published_count").isNull(), "unpublished")
        .when(F.col("batch_count").isNull(), "orphan")
        .when(is_match, "match")
        .otherwise("drift")
    )
    recomputed = prefix_columns(with_day_as_string(daily_stats(classified)), "batch")
    return recomputed.join(
        prefix_columns(published, "published"), "day", "full"
    ).select(
        "day", status.alias("status"), "batch_count", "published_count", *avg_columns
    )
