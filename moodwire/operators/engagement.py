"""Reports on how article sentiment relates to upvotes and comments.

Each report starts with an aggregation that Spark combines map-side. Window functions then run on
the aggregated rows, whose count depends on the number of dates or labels rather than stories.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.dates import explode_periods, utc_date
from moodwire.functions.text import url_host
from moodwire.operators.classify import get_top_label, with_weights
from moodwire.operators.scorers import Label, cue_word_scorer
from moodwire.operators.skew import first_per_key
from moodwire.schemas import POLAR_LABELS, OPTIMISTIC, PESSIMISTIC

CONFIDENCE_BANDS = 20
TREND_DAYS = 7

# Maps each averaged measure to its source column in the classified table.
_MEASURE_COLUMNS = {
    "confidence": "sentiment_score",
    "upvotes": "score",
    "comments": "descendants",
}


def filter_polar_sentiment(classified: DataFrame) -> DataFrame:
    """Keep rows labelled optimistic or pessimistic."""
    return classified.filter(F.col("sentiment_label").isin(*POLAR_LABELS))


def filter_dated_stories(classified: DataFrame) -> DataFrame:
    """Keep rows with a publication time, and add its UTC date as `day`."""
    dated_stories = classified.filter(F.col("date_published").isNotNull())
    return dated_stories.withColumn("day", utc_date("date_published"))


def sentiment_count_aggs() -> list[Column]:
    """Return the aggregates `optimistic` and `pessimistic`, which count rows with that label."""
    return [
        F.count_if(F.col("sentiment_label") == label).alias(label)
        for label in POLAR_LABELS
    ]


def unpivot_metrics(classified: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot upvotes and comments into (`metric`, `value`) rows."""
    metrics = [F.col("score").alias("upvotes"), F.col("descendants").alias("comments")]
    return classified.unpivot(list(id_columns), metrics, "metric", "value")


def top_story_sort_key() -> Column:
    """Return a struct that sorts by `score` descending (nulls last), then `id` ascending."""
    score = F.col("score")
    return F.struct(score.isNull(), F.bitwise_not(score), "id", score)


def compute_sentiment_distribution(classified: DataFrame) -> DataFrame:
    """Summarise articles by sentiment label, including blank and failed rows."""
    return classified.groupBy("sentiment_label").agg(
        *_summary_aggs("confidence", "upvotes")
    )


def sentiment_engagement(classified: DataFrame) -> DataFrame:
    """Compare optimistic and pessimistic articles by confidence, upvotes and comments."""
    total_upvotes = F.sum("score").alias("total_upvotes")
    return (
        filter_polar_sentiment(classified)
        .groupBy("sentiment_label")
        .agg(*_summary_aggs(*_MEASURE_COLUMNS), total_upvotes)
    )


def compute_daily_sentiment(classified: DataFrame) -> DataFrame:
    """Summarise dated articles by day and sentiment label."""
    return (
        filter_dated_stories(classified)
        .groupBy("day", "sentiment_label")
        .agg(*_summary_aggs(*_MEASURE_COLUMNS))
    )


def compute_topic_sentiment(
    classified: DataFrame, topics: Sequence[Label]
) -> DataFrame:
    """Summarise articles by topic and sentiment; the topic is `none` if no cue word matches."""
    weights = F.col("weights")
    topic = F.when(F.array_max(weights) > 1, get_top_label(weights, topics)).otherwise(
        "none"
    )
    return (
        with_weights(
            filter_polar_sentiment(classified),
            topics,
            cue_word_scorer,
            unless=F.col("text").isNull(),
        )
        .groupBy(topic.alias("topic"), "sentiment_label")
        .agg(*_summary_aggs(*_MEASURE_COLUMNS))
    )


def engagement_rollup(classified: DataFrame) -> DataFrame:
    """Roll up engagement by day, month and all time, per polar label and combined as `both`.

    Stories are pre-aggregated by day and label, so only those rows fan out to the six groupings.
    """
    partial_aggs = [F.count("*").alias("rows"), F.sum("score").alias("upvotes")]
    for name, column in _MEASURE_COLUMNS.items():
        partial_aggs.append(F.sum(F.col(column).cast("double")).alias(f"{name}_sum"))
        partial_aggs.append(F.count(column).alias(f"{name}_count"))
    mean_aggs = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in _MEASURE_COLUMNS
    ]
    return (
        filter_dated_stories(filter_polar_sentiment(classified))
        .groupBy("day", "sentiment_label")
        .agg(*partial_aggs)
        .select("*", explode_periods(F.col("day")))
        .withColumn(
            "sentiment_label", F.explode(F.array("sentiment_label", F.lit("both")))
        )
        .groupBy("grain", "period", "sentiment_label")
        .agg(
            F.sum("rows").alias("article_count"),
            *mean_aggs,
            F.sum("upvotes").alias("total_upvotes"),
        )
    )


def compute_sentiment_trend(classified: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-day optimistic share, filling in missing dates."""
    optimistic_upvotes = F.when(F.col("sentiment_label") == OPTIMISTIC, F.col("score"))
    daily_totals = (
        filter_dated_stories(filter_polar_sentiment(classified))
        .groupBy("day")
        .agg(
            *sentiment_count_aggs(),
            F.sum(optimistic_upvotes).alias("optimistic_upvotes"),
            F.sum("score").alias("upvotes"),
        )
    )
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    gap_filled_totals = (
        daily_totals.withColumn("until", fill_end_date)
        .withColumn(
            "date", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
        )
        .select(
            F.date_from_unix_date("date").alias("day"),
            *(
                F.when(F.col("date") == F.unix_date("day"), F.col(name)).alias(name)
                for name in daily_totals.columns[1:]
            ),
        )
        .fillna(0)
    )
    rolling_window = Window.orderBy("day").rowsBetween(
        1 - TREND_DAYS, Window.currentRow
    )
    polar_count = F.col(OPTIMISTIC) + F.col(PESSIMISTIC)
    rolling_share = F.try_divide(
        F.sum(OPTIMISTIC).over(rolling_window), F.sum(polar_count).over(rolling_window)
    )
    return gap_filled_totals.select(
        "day",
        *POLAR_LABELS,
        F.try_divide(OPTIMISTIC, polar_count).alias("optimistic_share"),
        rolling_share.alias("optimistic_share_7d"),
        F.try_divide("optimistic_upvotes", "upvotes").alias("upvote_share"),
    )


def compute_confidence_bands(classified: DataFrame) -> DataFrame:
    """Count articles by label and confidence band, with the label's share at or above each band."""
    confidence = F.col("sentiment_score")
    band = F.least(F.floor(confidence * CONFIDENCE_BANDS), F.lit(CONFIDENCE_BANDS - 1))
    label_window = Window.partitionBy("sentiment_label")
    article_total = F.sum("article_count")
    return (
        filter_polar_sentiment(classified)
        .filter(confidence.between(0, 1))
        .groupBy("sentiment_label", band.cast("int").alias("band"))
        .agg(*_summary_aggs("upvotes"))
        .withColumn(
            "kept_share",
            article_total.over(label_window.orderBy(F.desc("band")))
            / article_total.over(label_window),
        )
    )


def engagement_gap_test(classified: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for optimistic vs. pessimistic means, per week and metric."""
    values_by_label = {
        label: F.when(F.col("sentiment_label") == label, F.col("value"))
        for label in POLAR_LABELS
    }
    mean_diff = F.avg(values_by_label[OPTIMISTIC]) - F.avg(values_by_label[PESSIMISTIC])
    standard_error = F.sqrt(
        sum(
            F.try_divide(F.var_samp(column), F.count(column))
            for column in values_by_label.values()
        )
    )
    stories_with_week = filter_dated_stories(
        filter_polar_sentiment(classified)
    ).withColumn("week", F.trunc("day", "week"))
    return (
        unpivot_metrics(stories_with_week, ["week", "sentiment_label"])
        .groupBy("week", "metric")
        .agg(
            *(
                F.count(values_by_label[label]).alias(f"n_{label}")
                for label in POLAR_LABELS
            ),
            *(
                F.avg(values_by_label[label]).alias(f"mean_{label}")
                for label in POLAR_LABELS
            ),
            F.try_divide(mean_diff, standard_error).alias("t_statistic"),
        )
    )


def host_sentiment(classified: DataFrame) -> DataFrame:
    """Summarise volume, sentiment and engagement by host; null hosts form a single group."""
    optimistic_count, pessimistic_count = sentiment_count_aggs()
    return classified.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("*").alias("article_count"),
        F.count_distinct("author").alias("authors"),
        optimistic_count,
        pessimistic_count,
        F.try_divide(optimistic_count, optimistic_count + pessimistic_count).alias(
            "optimistic_share"
        ),
        *_avg_aggs("upvotes", "comments"),
    )


def author_profiles(classified: DataFrame) -> DataFrame:
    """Summarise each author's deduplicated stories by volume, sentiment, upvotes and streak."""
    dedup_order = [
        F.desc_nulls_last("score"),
        F.desc_nulls_last("sentiment_score"),
        F.asc_nulls_last("date_published"),
        F.asc_nulls_last("sentiment_label"),
    ]
    stories = first_per_key(
        classified.dropna(subset="author"), ["id", "author"], dedup_order
    )
    daily_stats = stories.groupBy(
        "author", utc_date("date_published").alias("day")
    ).agg(
        F.count("*").alias("stories"),
        *sentiment_count_aggs(),
        F.sum(F.coalesce("score", F.lit(0))).alias("total_upvotes"),
        F.min(top_story_sort_key()).alias("best"),
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("author").orderBy("day")
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("stories", *POLAR_LABELS, "total_upvotes")
    ]
    return (
        daily_stats.withColumn("streak", streak_id)
        .groupBy("author", "streak")
        .agg(*sum_aggs, F.min("best").alias("best"), F.count("day").alias("days"))
        .groupBy("author")
        .agg(
            *sum_aggs,
            F.min("best")["id"].alias("best_id"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )


def _avg_aggs(*measures: str) -> list[Column]:
    return [F.avg(_MEASURE_COLUMNS[name]).alias(f"avg_{name}") for name in measures]


def _summary_aggs(*measures: str) -> list[Column]:
    return [F.count("*").alias("article_count"), *_avg_aggs(*measures)]
