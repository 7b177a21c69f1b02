"""Latest state, vote growth and article events for items fetched from the site's API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.dates import MICROS_PER_HOUR, floor_div, from_epoch, utc_date
from moodwire.functions.text import is_non_empty
from moodwire.operators.ordered import with_previous_value
from moodwire.operators.skew import first_per_key


def is_story() -> Column:
    """Return whether an item is a story, as opposed to a comment, job or poll."""
    return F.col("item_type") == "story"


def is_linked_story() -> Column:
    """Return whether an item is a story with a non-empty URL."""
    return is_story() & is_non_empty(F.col("url"))


def filter_successful_fetches(api_items: DataFrame) -> DataFrame:
    """Keep rows with no fetch error."""
    return api_items.filter(F.col("fetch_error").isNull())


def get_latest_items(api_items: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each id."""
    return first_per_key(
        filter_successful_fetches(api_items), ["id"], [F.desc("fetch_id")]
    )


def get_linked_stories(api_items: DataFrame) -> DataFrame:
    """Return the latest item records that are stories with a URL."""
    return get_latest_items(api_items).filter(is_linked_story())


def get_withdrawn_ids(api_items: DataFrame) -> DataFrame:
    """Return each `id` whose latest record is not a story with a URL."""
    return (
        get_latest_items(api_items)
        .filter(~is_linked_story().eqNullSafe(True))
        .select("id")
    )


def resolve_items(ids: DataFrame, api_items: DataFrame) -> DataFrame:
    """Return the latest item record for each distinct `id`; unmatched ids are dropped."""
    return get_latest_items(api_items).join(ids, "id", "left_semi")


def build_article_events(api_items: DataFrame) -> DataFrame:
    """Build one event per linked story from its first valid fetch, with a speed layer `payload`.

    Null metrics are omitted from the payload, because the speed layer rejects explicit nulls.
    """
    dated_stories = filter_successful_fetches(api_items).filter(
        is_linked_story() & F.col("unix_time").isNotNull()
    )
    events = first_per_key(dated_stories, ["id"], [F.asc("fetch_id")]).select(
        "id",
        F.col("fetched_at").alias("emitted_at"),
        utc_date(from_epoch(F.col("unix_time"))).cast("string").alias("day"),
        F.col("score").alias("upvotes"),
        F.col("descendants").alias("comments"),
    )
    payload = F.to_json(
        F.struct("day", "upvotes", "comments"), {"ignoreNullFields": "true"}
    )
    return events.withColumn("payload", payload)


def vote_growth(api_items: DataFrame) -> DataFrame:
    """Compute the votes gained between consecutive fetches, grouped by story age in hours."""
    story_fetches = filter_successful_fetches(api_items).filter(
        is_story() & F.col("score").isNotNull() & F.col("unix_time").isNotNull()
    )
    # When fetches share a timestamp, the first ends an interval and the last starts the next.
    scores_by_timestamp = story_fetches.groupBy("id", "fetched_at").agg(
        F.min_by("score", "fetch_id").alias("first_score"),
        F.max_by("score", "fetch_id").alias("last_score"),
        F.max_by("unix_time", "fetch_id").alias("unix_time"),
    )
    interval_start = F.struct("fetched_at", "last_score", "unix_time")
    intervals = with_previous_value(
        scores_by_timestamp, ["id"], ["fetched_at"], interval_start
    ).dropna(subset="previous")
    age_seconds = F.unix_seconds("previous.fetched_at") - F.col("previous.unix_time")
    interval_micros = F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")
    votes_gained = F.sum(F.col("first_score") - F.col("previous.last_score"))
    total_hours = (
        F.sum(interval_micros.cast("decimal(20, 0)")).cast("double") / MICROS_PER_HOUR
    )
    return intervals.groupBy(floor_div(age_seconds, 3600).alias("age_hours")).agg(
        F.count("*").alias("intervals"),
        F.count_distinct("id").alias("stories"),
        votes_gained.alias("votes_gained"),
        (votes_gained / total_hours).alias("votes_per_hour"),
    )
