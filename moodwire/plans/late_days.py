"""Merge late-arriving stories into a daily table, rewriting only the affected days.

Each day stores sums and counts, so its stats match a full recompute. It also records the names of
the loads already applied, which makes loads idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators import daily
from moodwire.operators.skew import anti_join_by_keys
from moodwire.operators.stories import get_eligible_stories
from moodwire.sources.targets import Target


def initialize_table(classified: DataFrame, table: Target) -> None:
    """Initialize the table, keyed by `day`, from the classified stories."""
    defaults = {
        "late_count": F.lit(0).cast("bigint"),
        "loads": F.array().cast("array<string>"),
    }
    table.replace(
        daily.daily_sums(daily.select_article_metrics(classified)).withColumns(defaults)
    )


def apply_load(
    load_name: str, raw_stories: DataFrame, classified: DataFrame, table: Target
) -> None:
    """Add a load's eligible stories to the daily totals, excluding ids already in `classified`."""
    late_rows = anti_join_by_keys(get_eligible_stories(raw_stories), classified, ["id"])
    sums = daily.daily_sums(daily.select_article_metrics(late_rows)).withColumn(
        "added", F.col("article_count")
    )
    applied_loads = F.coalesce("loads", F.array())
    updated = (
        daily.add_stored_sums(sums, table.read())
        .filter(~F.array_contains(applied_loads, load_name))
        .withColumn("late_count", F.coalesce("late_count", F.lit(0)) + F.col("added"))
        .withColumn("loads", F.array_append(applied_loads, load_name))
    )
    table.upsert(updated.drop("added"))


def read_daily_stats(table: Target) -> DataFrame:
    """Return the daily stats, including each day's count of late-arriving stories."""
    return table.read().select(
        "day", "article_count", "late_count", *daily.avg_columns_from_sums()
    )
