"""Build raw stories from feeds, items and pages, and report the collection backlog and funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.dates import utc_iso
from moodwire.functions.text import is_non_empty
from moodwire.operators import feeds, items, pages
from moodwire.operators.skew import lookup, anti_join_by_keys
from moodwire.operators.stories import MIN_TEXT_LENGTH
from moodwire.workspace import materialize


def build_raw_stories(
    linked_stories: DataFrame,
    page_fetches: DataFrame,
    extractor: pages.Extractor = pages.extract_text,
) -> DataFrame:
    """Build raw stories from linked stories, dropping those with no extracted page text.

    Items that were fetched live retain the full API response in `body`.
    """
    with_pages = pages.attach_pages(linked_stories, page_fetches, extractor)
    return with_pages.filter(F.col("text_length") > 0).select(
        "id",
        "posted_by",
        "unix_time",
        "item_type",
        "title",
        "url",
        "text",
        "score",
        "descendants",
        "kids",
        "text_length",
        utc_iso("scraped_at").alias("scraped_at"),
        *{"body"}.intersection(with_pages.columns),
    )


def backlog(
    snapshots: DataFrame,
    api_items: DataFrame,
    page_fetches: DataFrame,
    raw_stories: DataFrame,
) -> DataFrame:
    """List the stories seen on a feed but not yet stored, with the `next_step` for each."""
    feed_stories = (
        feeds.feed_entries(snapshots)
        .groupBy("id")
        .agg(
            F.min("feed_rank").alias("best_rank"),
            F.max("fetched_at").alias("last_listed"),
        )
    )
    latest_items = items.get_latest_items(api_items).select(
        "id", "fetch_id", "item_type", "url"
    )
    pending = lookup(
        anti_join_by_keys(feed_stories, raw_stories, ["id"]), latest_items, ["id"]
    )
    unfetched = pending.filter("fetch_id IS NULL").withColumn(
        "next_step", F.lit("fetch_item")
    )
    page_step = F.when(F.col("has_page"), "extract").alias("next_step")
    downloads = pages.get_latest_downloads(page_fetches).select("url", page_step)
    linked_stories = lookup(pending.filter(items.is_linked_story()), downloads, ["url"])
    return unfetched.unionByName(
        linked_stories.fillna({"next_step": "fetch_page"})
    ).select("id", "next_step", "url", "best_rank", "last_listed")


def compute_collection_funnel(
    snapshots: DataFrame,
    api_items: DataFrame,
    page_fetches: DataFrame,
    feed_length: int = feeds.DEFAULT_FEED_LENGTH,
) -> DataFrame:
    """Count stories per feed by outcome: the stage where they were dropped, or `classifiable`."""
    feed_stories = (
        feeds.feed_entries(snapshots)
        .groupBy("feed", "id")
        .agg(F.min("feed_rank").alias("best_rank"))
    )
    latest_items = items.get_latest_items(api_items).select(
        "id", "fetch_id", "item_type", "url"
    )
    drop_reason = (
        F.when(F.col("best_rank") >= feed_length, "beyond_limit")
        .when(F.col("fetch_id").isNull(), "no_item")
        .when(~items.is_story().eqNullSafe(True), "not_story")
        .when(~is_non_empty(F.col("url")), "no_url")
    )
    item_outcomes = lookup(feed_stories, latest_items, ["id"]).select(
        "feed", "id", "url", drop_reason.alias("outcome")
    )
    entries = materialize(item_outcomes, "feed-entries")
    page_outcome = (
        F.when(F.col("scraped_at").isNull(), "fetch_failed")
        .when(F.col("text_length") == 0, "no_text")
        .when(F.col("text_length") < MIN_TEXT_LENGTH, "too_short")
        .otherwise("classifiable")
    )
    # Join on URL and parse pages only for entries that passed the earlier checks.
    with_pages = pages.attach_pages(
        entries.filter(F.col("outcome").isNull()), page_fetches
    )
    feed_total = F.sum("story_count").over(Window.partitionBy("feed"))
    return (
        with_pages.select("feed", page_outcome.alias("outcome"))
        .unionByName(entries.dropna(subset="outcome").select("feed", "outcome"))
        .groupBy("feed", "outcome")
        .agg(F.count("*").alias("story_count"))
        .withColumn("share", F.col("story_count") / feed_total)
    )
