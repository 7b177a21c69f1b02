"""Incremental daily statistics computed from the latest API fetch of each story.

A narrow state table keyed by id holds each id's latest fetch. When a newer fetch supersedes it, the
old values are retracted from their daily sums and the new ones added. A batch writes only the ids
and days that it changes, and makes no assumption about how ids are assigned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.dates import from_epoch, utc_date
from moodwire.operators import daily
from moodwire.operators.items import is_linked_story, filter_successful_fetches
from moodwire.sources.targets import KeyedFolder, Target
from moodwire.streaming.runs import StreamRun
from moodwire.workspace import ScratchTables


def start_item_stats(
    api_items: DataFrame, target: Target, run: StreamRun
) -> StreamingQuery:
    """Maintain daily statistics in `target` for ids whose latest fetch is a dated, linked story.

    Sums are committed before item state, and replays are idempotent. A batch replayed between the
    two commits skips days that already have its batch id; one replayed after both finds nothing
    newer than the stored state.
    """
    spark = api_items.sparkSession
    sums_table = KeyedFolder(spark, f"{run.progress}/sums", ["day"])
    item_state = KeyedFolder(spark, f"{run.progress}/items", ["id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTables(spark) as scratch:
            latest_df = batch_df.groupBy("id").agg(F.max("reading").alias("reading"))
            changes = scratch.store(
                _filter_newer_readings(scratch.store(latest_df, "newest"), item_state),
                "changes",
            )
            deltas = F.stack(F.lit(2), "reading", F.lit(1), "replaced", F.lit(-1))
            articles = changes.select(deltas.alias("article", "sign")).select(
                "article.*", "sign"
            )
            updated_sums = daily.daily_sums(
                articles.dropna(subset="day"), F.col("sign")
            )
            if sums_table.exists():
                is_pending = F.col("batch_id").isNull() | (F.col("batch_id") < batch_id)
                updated_sums = daily.add_stored_sums(
                    updated_sums, sums_table.read()
                ).filter(is_pending)
            sums_table.upsert(
                updated_sums.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            item_state.upsert(changes.drop("replaced").sortWithinPartitions("id"))
        target.replace(daily.stats_from_sums(sums_table.read()))

    return run.for_each_batch(_to_readings(api_items), process_batch)


def _to_readings(api_items: DataFrame) -> DataFrame:
    """Project fetches to a `reading` struct that sorts by recency; `day` is null if ineligible."""
    day = F.when(is_linked_story(), utc_date(from_epoch(F.col("unix_time")))).alias(
        "day"
    )
    metrics = F.col("score").alias("upvotes"), F.col("descendants").alias("comments")
    return filter_successful_fetches(api_items).select(
        "id", F.struct("fetch_id", day, *metrics).alias("reading")
    )


def _filter_newer_readings(latest_df: DataFrame, item_state: Target) -> DataFrame:
    """Return readings newer than the stored state, with any previous reading as `replaced`."""
    stored_df = latest_df.limit(0)
    if item_state.exists():
        # Most fetches are for recent ids, so a range filter lets the scan skip most of the table.
        min_id, max_id = latest_df.agg(F.min("id"), F.max("id")).first()
        stored_df = item_state.read(matching=latest_df).filter(
            F.col("id").between(min_id, max_id)
        )
    joined_df = latest_df.join(stored_df.toDF("id", "replaced"), "id", "left")
    return joined_df.filter(
        F.col("replaced").isNull() | (F.col("reading") > F.col("replaced"))
    )
