"""Sessionize feed snapshots to track how long stories stay on each feed.

A stay is a session of sightings with no gap longer than `STAY_GAP`. Sightings are grouped into
tumbling windows (slots) of that length, so those in one slot always belong to the same stay. The
stream maintains per-slot aggregates, and adjacent slots are merged on read. A late snapshot that
bridges two stays therefore needs no retraction, and open stays are visible immediately.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.dates import utc_date
from moodwire.operators.feeds import extract_feed_sightings
from moodwire.sources.targets import PartitionedFolder, Target
from moodwire.streaming.runs import StreamRun, with_optional_watermark

STAY_GAP = timedelta(minutes=60)
SLOT_KEY = ["day", "feed", "id", "slot"]


def open_slots_table(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return the slots table, partitioned by day so that a batch rewrites only affected days."""
    return PartitionedFolder(spark, path, SLOT_KEY, partition_by="day")


def start_tracking(
    snapshots: DataFrame,
    slots_table: Target,
    run: StreamRun,
    horizon: str | None = None,
) -> StreamingQuery:
    """Aggregate each story's sightings per slot and upsert into `slots_table` by `SLOT_KEY`."""
    slot_stats = (
        with_optional_watermark(
            extract_feed_sightings(snapshots), "fetched_at", horizon
        )
        .groupBy("feed", "id", F.window("fetched_at", f"{STAY_GAP.seconds} seconds"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("sightings"),
            F.min("feed_rank").alias("best_rank"),
        )
    )
    start = F.col("window.start")
    keyed_stats = slot_stats.withColumns({"slot": start, "day": utc_date(start)}).drop(
        "window"
    )
    return run.for_each_batch(
        keyed_stats, lambda batch_df, _: slots_table.upsert(batch_df)
    )


def read_stays(slots_table: Target) -> DataFrame:
    """Return one row per stay, including open ones. A story has at most one slot per hour."""
    window_spec = Window.partitionBy("id", "feed").orderBy("slot")
    is_new_stay = F.col("first_seen") > F.lag("last_seen").over(window_spec) + STAY_GAP
    return (
        slots_table.read()
        .withColumn("stay", F.count_if(is_new_stay).over(window_spec))
        .groupBy("feed", "id", "stay")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.min("best_rank").alias("best_rank"),
        )
        .drop("stay")
    )
