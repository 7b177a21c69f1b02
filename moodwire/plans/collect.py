"""Ingest stories and their article text from a ranked feed into the raw folder."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import feeds, items, pages
from moodwire.operators.collection import build_raw_stories
from moodwire.plans import fetch
from moodwire.sources import jsonl
from moodwire.sources.dataset import append_to_table
from moodwire.sources.targets import KeyedFolder
from moodwire.sources.transports import LiveSite, PageTransport
from moodwire.workspace import materialize, new_folder

log = logging.getLogger(__name__)


def collect_stories(
    snapshots: DataFrame,
    api_items: DataFrame,
    page_fetches: DataFrame,
    output_folder: str,
    feed: str = "top",
    story_count: int = feeds.DEFAULT_FEED_LENGTH,
    extractor: pages.Extractor = pages.extract_text,
    records_per_file: int = jsonl.RECORDS_PER_FILE,
) -> int:
    """Append a feed's stories to the raw folder from recorded responses and return the count.

    The `story_count` limit is applied before filtering, so fewer stories may be written: ids
    without an item, items without a link and pages without text are skipped.
    """
    feed_items = items.resolve_items(
        feeds.get_top_feed_ids(snapshots, feed, story_count), api_items
    )
    linked = materialize(
        feed_items.filter(items.is_linked_story()).drop("text"), "listed-stories"
    )
    observation = Observation()
    stories = build_raw_stories(linked, page_fetches, extractor)
    jsonl.append_stories(
        stories.observe(observation, F.count("*").alias("stories")),
        output_folder,
        records_per_file,
    )
    collected_count = observation.get.get("stories", 0)
    log.info(
        "collected %d stories with article text into %s", collected_count, output_folder
    )
    return collected_count


def crawl(
    spark: SparkSession,
    site: LiveSite,
    page_transport: PageTransport,
    output_folder: str,
    feed: str = "top",
    story_count: int = feeds.DEFAULT_FEED_LENGTH,
    extractor: pages.Extractor = pages.extract_text,
    dataset: str | None = None,
) -> int:
    """Poll a live feed, fetch its items and pages, ingest the stories and return the count.

    If a `dataset` folder is given, the responses are also appended to its tables for reporting.
    """
    feeds.validate_feed(feed, story_count)
    snapshot = fetch.call_with_retry(
        spark.createDataFrame([(feed,)], "feed string"), site.feeds
    )
    if fetch_error := snapshot.first()["fetch_error"]:
        raise RuntimeError(f"could not read the {feed} feed: {fetch_error}")
    api_items = fetch.fetch_items(
        feeds.get_top_feed_ids(snapshot, feed, story_count),
        site.items,
        KeyedFolder(spark, new_folder(spark, "items"), ["id"]),
    )
    page_fetches = fetch.fetch_pages(
        items.get_linked_stories(api_items),
        page_transport,
        KeyedFolder(spark, new_folder(spark, "pages"), ["url"]),
    )
    if dataset is not None:
        append_to_table(snapshot, dataset, "feed_snapshots")
        append_to_table(api_items, dataset, "api_items")
        append_to_table(page_fetches.dropna(subset="fetch_id"), dataset, "page_fetches")
    return collect_stories(
        snapshot, api_items, page_fetches, output_folder, feed, story_count, extractor
    )
