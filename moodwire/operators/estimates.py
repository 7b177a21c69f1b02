"""Sketch- and sample-based estimates for metrics that are too expensive to compute exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import format_month, explode_periods
from moodwire.functions.text import is_blank, url_host
from moodwire.operators.classify import classify
from moodwire.operators.engagement import (
    unpivot_metrics,
    filter_dated_stories,
    filter_polar_sentiment,
)
from moodwire.operators.scorers import Label, Scorer, cue_word_scorer
from moodwire.operators.skew import first_per_key, lookup, top_n_per_key
from moodwire.schemas import OPTIMISTIC
from moodwire.session import get_task_slots
from moodwire.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)
# This many counters limit the error in a host's count to about 0.1% of its label's rows.
MAX_TRACKED_HOSTS = 3_000


def build_daily_reach_sketches(classified: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of each day's authors and URLs."""
    sketch_aggs = (
        F.hll_sketch_agg(F.nullif(F.col(column), F.lit("")), SKETCH_BITS).alias(
            f"{column}_sketch"
        )
        for column in ("author", "url")
    )
    return (
        filter_dated_stories(classified)
        .groupBy("day")
        .agg(F.count("*").alias("article_count"), *sketch_aggs)
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct author and URL counts by day, month and all time."""
    return (
        sketches.select("*", explode_periods(F.col("day")))
        .groupBy("grain", "period")
        .agg(*_reach_aggs())
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct author and URL counts over an inclusive date range."""
    return sketches.filter(F.col("day").between(start_date, end_date)).agg(
        *_reach_aggs()
    )


def _reach_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("article_count"), F.lit(0)).alias("article_count"),
        F.hll_sketch_estimate(F.hll_union_agg("author_sketch")).alias("authors"),
        F.hll_sketch_estimate(F.hll_union_agg("url_sketch")).alias("urls"),
    ]


def estimate_engagement_quantiles(
    classified: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of upvotes and comments per label."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        unpivot_metrics(classified, ["sentiment_label"])
        .filter(F.col("value").isNotNull())
        .groupBy("sentiment_label", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("sentiment_label", "metric", "percent", "value_count", "estimate")
    )


def find_frequent_hosts(classified: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hosts with at least `min_share` of a polar label's articles, in constant memory.

    The threshold is 75% of `min_share`, so that sketch error does not cause false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(MAX_TRACKED_HOSTS, 20 * top_k)
    top_hosts = F.call_function(
        "approx_top_k", F.col("host"), F.lit(top_k), F.lit(max_tracked)
    )
    return (
        filter_polar_sentiment(classified)
        .select("sentiment_label", url_host(F.col("url")).alias("host"))
        .filter(F.col("host").isNotNull())
        .groupBy("sentiment_label")
        .agg(top_hosts.alias("hosts"), F.count("*").alias("label_rows"))
        .select(
            "sentiment_label",
            F.inline("hosts").alias("host", "estimated_rows"),
            "label_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("label_rows"))
    )


def estimate_sentiment_share(
    stories: DataFrame,
    labels: Sequence[Label],
    scorer: Scorer = cue_word_scorer,
    samples_per_month: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each month's optimistic share by scoring a uniform sample of its stories."""
    population = filter_dated_stories(stories).filter(~is_blank(F.col("text")))
    population = population.select(format_month(F.col("day")).alias("month"), "text")
    monthly_counts = population.groupBy("month").agg(F.count("*").alias("population"))
    # Sample the rows with the lowest random keys. Keys far above the expected cutoff are filtered
    # out before the shuffle; the probability that this leaves too few rows is below 1e-40.
    randomized = lookup(
        population, materialize(monthly_counts, "month-sizes"), ["month"]
    ).withColumn("lot", F.rand(seed))
    candidates = randomized.filter(
        F.col("lot") * F.col("population") < 2 * samples_per_month + 100
    )
    sample = top_n_per_key(candidates, ["month"], [F.asc("lot")], samples_per_month)
    return (
        classify(
            sample.repartition(get_task_slots(stories.sparkSession)), labels, scorer
        )
        .groupBy("month", "population")
        .agg(
            F.count("*").alias("sampled"),
            F.avg((F.col("sentiment_label") == OPTIMISTIC).cast("int")).alias(
                "optimistic_share"
            ),
        )
    )


def review_sample(classified: DataFrame, samples_per_stratum: int = 25) -> DataFrame:
    """Sample stories for manual review, stratified by sentiment label and confidence level.

    Rows are selected by a hash of the id, so the sample is deterministic and changes little as the
    table grows. `weight` is the number of stories that each sampled row represents.
    """
    dedup_order = [
        F.desc("sentiment_score"),
        F.asc("sentiment_label"),
        F.asc_nulls_last("url"),
    ]
    confidence = F.col("sentiment_score")
    confidence_level = (
        F.when(confidence < 0.6, "low")
        .when(confidence < 0.8, "middle")
        .otherwise("high")
    )
    stories = first_per_key(
        filter_polar_sentiment(classified), ["id"], dedup_order
    ).select(
        "id", "sentiment_label", confidence_level.alias("certainty"), confidence, "url"
    )
    stratum_keys = ["sentiment_label", "certainty"]
    sample = top_n_per_key(
        stories,
        stratum_keys,
        [F.sha2(F.col("id").cast("string"), 256)],
        samples_per_stratum,
    )
    weight = F.col("count") / F.least("count", F.lit(samples_per_stratum))
    sample_with_counts = sample.join(
        stories.groupBy(*stratum_keys).count(), stratum_keys
    )
    return sample_with_counts.select(*stories.columns, weight.alias("weight"))
