"""Parsing of ranked feed snapshots, and metrics on story rank, tenure and turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once, let
from moodwire.functions.dates import MICROS_PER_SECOND
from moodwire.functions.strict_json import parse_integer_array
from moodwire.operators.ordered import as_of_join, with_previous_value
from moodwire.operators.skew import first_per_key, lookup
from moodwire.operators.stories import get_most_confident_labels

FEEDS = ("top", "new", "best")
DEFAULT_FEED_LENGTH = 1000
STORIES_PER_PAGE = 30
# The polling intervals that `compute_feed_turnover` compares, in minutes.
POLL_INTERVALS = (5, 15, 60, 360, 1440)


def validate_feed(feed: str, limit: int) -> None:
    """Raise ValueError if `feed` is unknown or `limit` is negative."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose one of {', '.join(FEEDS)}")
    if limit < 0:
        raise ValueError(f"cannot take {limit} stories from a feed")


def feed_entries(snapshots: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each snapshot's ids with their zero-based `feed_rank`, optionally the first `limit`.

    Null entries are dropped but still count towards ranks. An unparseable body produces no rows.
    """
    ids = parse_integer_array(F.col("body"))
    if limit is not None:
        ids = F.slice(ids, 1, limit)
    entries = F.posexplode(ids).alias("feed_rank", "id")
    return snapshots.select("snapshot_id", "feed", "fetched_at", entries).filter(
        "id IS NOT NULL"
    )


def get_top_feed_ids(
    snapshots: DataFrame, feed: str, limit: int = DEFAULT_FEED_LENGTH
) -> DataFrame:
    """Return each distinct `id` that has appeared in the first `limit` entries of `feed`."""
    validate_feed(feed, limit)
    return (
        feed_entries(snapshots.filter(F.col("feed") == feed), limit)
        .select("id")
        .distinct()
    )


def extract_feed_sightings(snapshots: DataFrame) -> DataFrame:
    """Return each id once per snapshot at its best rank. Shuffle-free, so it supports streaming."""
    ids = F.col("ids")
    entries = F.arrays_zip(
        ids.alias("id"), F.sequence(F.lit(0), F.size(ids) - 1).alias("feed_rank")
    )

    def deduplicate_by_id(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["id"].eqNullSafe(
                F.get(sorted_entries, i - 1)["id"]
            ),
        )

    has_duplicates = F.size(F.array_distinct(ids)) < F.size(ids)
    unique_entries = F.when(
        has_duplicates, let(F.sort_array(entries), deduplicate_by_id)
    ).otherwise(entries)
    return (
        snapshots.withColumn("ids", parse_integer_array(F.col("body")))
        .select("snapshot_id", "feed", "fetched_at", F.inline(unique_entries))
        .dropna(subset="id")
    )


def compute_feed_tenure(snapshots: DataFrame) -> DataFrame:
    """Compute first-seen and last-seen times and rank statistics per story and feed."""
    # This is a sort-based aggregation, which is much faster with the id as the leading key.
    tenure = (
        extract_feed_sightings(snapshots)
        .groupBy("id", "feed")
        .agg(
            F.count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("feed_rank").alias("best_rank"),
            F.min_by("fetched_at", F.struct("feed_rank", "fetched_at")).alias(
                "best_at"
            ),
            F.avg("feed_rank").alias("avg_rank"),
            F.max_by("feed_rank", F.struct("fetched_at", "snapshot_id")).alias(
                "last_rank"
            ),
        )
    )
    return tenure.select("feed", "id", *tenure.columns[2:])


def compute_feed_turnover(snapshots: DataFrame) -> DataFrame:
    """Compute the share of a feed's ids that are new since the previous poll, by polling interval.

    Gaps are bucketed using `POLL_INTERVALS` as inclusive upper bounds; longer gaps get null.
    Empty polls are ignored, and polls with the same timestamp are deduplicated to the last one.
    """
    ids = F.array_distinct(F.array_compact(parse_integer_array(F.col("body"))))
    non_empty_snapshots = snapshots.withColumn("ids", evaluate_once(ids)).filter(
        F.size("ids") > 0
    )
    polls = first_per_key(
        non_empty_snapshots, ["feed", "fetched_at"], [F.desc("snapshot_id")]
    )
    gap_micros = F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")
    interval_buckets = (
        F.when(gap_micros <= minutes * 60 * MICROS_PER_SECOND, minutes)
        for minutes in POLL_INTERVALS
    )
    return (
        with_previous_value(
            polls, ["feed"], ["fetched_at"], F.struct("fetched_at", "ids")
        )
        .filter(F.col("previous").isNotNull())
        .groupBy("feed", F.coalesce(*interval_buckets).alias("within_minutes"))
        .agg(
            F.count("*").alias("polls"),
            F.sum(F.size("ids")).alias("listed"),
            F.sum(F.size(F.array_except("ids", "previous.ids"))).alias("newly_listed"),
        )
        .withColumn("new_share", F.col("newly_listed") / F.col("listed"))
    )


def compute_exposure_by_sentiment(
    snapshots: DataFrame, classified: DataFrame
) -> DataFrame:
    """Compute each sentiment label's share of placements per feed and page.

    Uses each story's highest-confidence label, or `unclassified` if it has none.
    """
    page_no = (
        (F.floor(F.col("feed_rank") / STORIES_PER_PAGE) + 1)
        .cast("int")
        .alias("page_no")
    )
    placement_counts = feed_entries(snapshots).groupBy("feed", page_no, "id").count()
    page_total = F.sum("placements").over(Window.partitionBy("feed", "page_no"))
    return (
        lookup(placement_counts, get_most_confident_labels(classified), ["id"])
        .fillna({"sentiment_label": "unclassified"})
        .groupBy("feed", "page_no", "sentiment_label")
        .agg(F.sum("count").alias("placements"), F.count("*").alias("stories"))
        .withColumn("share", F.col("placements") / page_total)
    )


def votes_at_listing(snapshots: DataFrame, api_items: DataFrame) -> DataFrame:
    """Join each feed entry to the latest vote and comment counts fetched at or before its poll."""
    entries = feed_entries(snapshots).drop("feed")
    observation = F.struct("fetched_at", "fetch_id", "score", "descendants").alias(
        "reading"
    )
    observations = api_items.filter(F.col("fetch_error").isNull()).select(
        "id", "fetched_at", observation
    )
    return as_of_join(entries, observations, "id", "fetched_at").select(
        "snapshot_id",
        "feed_rank",
        "id",
        F.col("reading.fetched_at").alias("read_at"),
        F.col("reading.score").alias("upvotes"),
        F.col("reading.descendants").alias("comments"),
    )
