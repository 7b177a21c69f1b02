"""Test query plan properties that matter when one key holds a third of a very large table."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from moodwire.operators import ordered, pages, skew
from moodwire.queries.catalogue import QUERIES
from moodwire.session import fallback_settings
from moodwire.sources.dataset import read_table
from tests.support import assert_same_rows, get_physical_plan, shuffling_into

NUM_ROWS = 90_000
# Makes Spark treat the small test tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame spanning 15 minutes in which every third row has key 0."""
    with fallback_settings(spark, LARGE_SCALE_CONF), shuffling_into(spark, 32):
        yield spark.range(NUM_ROWS, numPartitions=12).select(
            F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key"),
            F.timestamp_millis(F.col("id") * 10).alias("time"),
            F.sha2(F.col("id").cast("string"), 256).alias("value"),
        )


def get_max_task_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_first_per_key_applies_partial_limit_before_shuffle(hot_rows):
    plan = get_physical_plan(skew.first_per_key(hot_rows, ["key"], [F.desc("time")]))

    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_batch_deduplication_preserves_distinct_rows(hot_rows):
    keys = hot_rows.select("key")

    deduplicated = skew.deduplicate_within_batches(keys)

    assert deduplicated.filter("key = 0").count() == keys.rdd.getNumPartitions()
    assert_same_rows(deduplicated.distinct(), keys.distinct())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_hot_key_when_right_side_is_aggregated(hot_rows, how):
    joined = skew.lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"], how)

    assert get_max_task_share(joined) < 0.15
    assert joined.count() == NUM_ROWS


def test_lookup_rejects_mismatched_join_key_types(hot_rows):
    with pytest.raises(TypeError, match="same types"):
        skew.lookup(hot_rows, hot_rows.select(F.col("key").cast("int")), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup(hot_rows, how):
    df = hot_rows.withColumn("key", F.nullif("key", F.lit(0))).filter(
        F.col("value") < "2"
    )
    lookup_df = df.filter("key IS NULL OR key % 2 = 0").groupBy("key").count()

    joined = skew.salted_lookup(df, lookup_df, ["key"], ["time"], how)

    assert_same_rows(joined, skew.lookup(df, lookup_df, ["key"], how))


def test_running_totals_carry_across_range_partitions(hot_rows):
    amount = F.ascii("value")

    result = ordered.with_preceding_sums(hot_rows, ["key"], ["time"], {"total": amount})

    expected = F.sum(amount).over(Window.partitionBy("key").orderBy("time")) - amount
    assert_same_rows(result, hot_rows.withColumn("total", expected))


def test_previous_value_matches_lag_without_partition_skew(hot_rows):
    result = ordered.with_previous_value(hot_rows, ["key"], ["time"], F.col("value"))

    assert get_max_task_share(result) < 0.15
    expected = F.lag("value").over(Window.partitionBy("key").orderBy("time"))
    assert_same_rows(result, hot_rows.withColumn("previous", expected))


def test_as_of_join_avoids_partition_skew(hot_rows):
    is_reading = F.col("value").startswith("000")
    reading = F.struct("time", "value")
    readings = hot_rows.filter(is_reading).select(
        "key", "time", reading.alias("reading")
    )

    result = ordered.as_of_join(hot_rows, readings, "key", "time")

    assert get_max_task_share(result) < 0.15
    expected = F.max(F.when(is_reading, reading)).over(
        Window.partitionBy("key").orderBy("time")
    )
    assert_same_rows(result, hot_rows.withColumn("reading", expected))


def test_extract_text_repartitions_only_on_request_and_after_filtering(
    spark, sample_data
):
    downloads = read_table(spark, sample_data, "page_fetches")

    assert "Exchange" not in get_physical_plan(pages.extract_text(downloads))
    repartitioned = pages.extract_text(downloads, tasks=5)
    assert re.search(
        "(?s)ArrowEvalPython.*Exchange.*Filter ", get_physical_plan(repartitioned)
    )
    assert get_max_task_share(repartitioned) < 0.21


@pytest.mark.parametrize(
    "name", ["extract_text", "attach_pages", "collection_funnel", "host_scrape_health"]
)
def test_pages_are_parsed_once(spark, awkward_data, name):
    assert (
        get_physical_plan(QUERIES[name](spark, awkward_data)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_engagement_quantiles",
        "approx_frequent_hosts",
        "author_profiles",
        "collection_backlog",
        "count_listing_gap",
        "daily_sentiment_trend",
        "engagement_gap_test",
        "engagement_rollup",
        "feed_exposure_by_sentiment",
        "host_sentiment",
        "repost_history",
        "review_sample",
        "sentiment_engagement",
        "top_articles_per_day",
        "trending_title_words",
        "vote_growth",
        "votes_at_listing",
        "attach_pages",
        "collection_funnel",
    ],
)
def test_unused_text_column_is_pruned(spark, awkward_data, name):
    with fallback_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000", **LARGE_SCALE_CONF}
    ):
        plan = get_physical_plan(QUERIES[name](spark, awkward_data))

    assert not re.search(r"ReadSchema: .*\btext:string", plan)
    assert not re.search("Cartesian|Broadcast", plan)
