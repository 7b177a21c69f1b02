"""Extract text from downloaded pages and join it to the stories that link to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.markup import extract_article_text
from moodwire.functions.text import url_host
from moodwire.operators.skew import (
    first_per_key,
    lookup,
    semi_join_by_keys,
    repartition_evenly,
)

# Maximum number of characters of article text stored per story.
MAX_TEXT_LENGTH = 100_000
NO_PAGE_ERROR = "no page was received"

# Maps downloads to one row per usable page, with `fetch_id`, `url`, `fetched_at` and `text`.
Extractor = Callable[[DataFrame], DataFrame]


def has_page() -> Column:
    """Return whether a download succeeded and has an HTML body, even an empty one."""
    return F.col("fetch_error").isNull() & F.col("html").isNotNull()


def get_latest_downloads(page_fetches: DataFrame) -> DataFrame:
    """Return `fetch_id`, `fetch_error` and `has_page` for each URL's latest download attempt."""
    fetch_metadata = page_fetches.select(
        "url", "fetch_id", "fetch_error", has_page().alias("has_page")
    )
    return first_per_key(fetch_metadata, ["url"], [F.desc("fetch_id")])


def truncate_text(df: DataFrame) -> DataFrame:
    """Truncate `text` to `MAX_TEXT_LENGTH` and add the resulting `text_length`."""
    truncated = df.withColumn("text", F.substring("text", 1, MAX_TEXT_LENGTH))
    return truncated.withColumn("text_length", F.length("text").cast("bigint"))


def extract_text(page_fetches: DataFrame, tasks: int | None = None) -> DataFrame:
    """Extract each usable page's text using markup rules; `rule` records which one matched.

    Pages are parsed in their input partitions, or repartitioned first if `tasks` is given.
    """
    article = extract_article_text(F.col("html")).alias("article")
    usable_pages = repartition_evenly(page_fetches.filter(has_page()), tasks)
    extracted = usable_pages.select("fetch_id", "url", "fetched_at", article)
    return extracted.select("fetch_id", "url", "fetched_at", "article.*")


def attach_pages(
    stories: DataFrame, page_fetches: DataFrame, extractor: Extractor = extract_text
) -> DataFrame:
    """Replace each story's `text` with its page text, and add `text_length` and `scraped_at`.

    Each page is parsed once, even if several stories link to it. If the latest download returned
    no page, the story gets empty text, a null `scraped_at` and the reason in `scrape_error`.
    """
    downloads = get_latest_downloads(page_fetches)
    is_failed = F.col("fetch_error").isNotNull()
    linked_downloads = downloads.filter(~is_failed).join(
        stories.select("url").distinct(), "url"
    )
    texts = truncate_text(
        extractor(
            semi_join_by_keys(page_fetches, linked_downloads.select("fetch_id", "url"))
        )
    )
    scrape_results = texts.select(
        "url", "text", "text_length", "fetched_at"
    ).unionByName(
        downloads.filter(is_failed).select("url", "fetch_error"),
        allowMissingColumns=True,
    )
    error = F.when(
        F.col("fetched_at").isNull(), F.coalesce("fetch_error", F.lit(NO_PAGE_ERROR))
    )
    return (
        lookup(
            stories.drop("text", "fetched_at", "fetch_error"), scrape_results, ["url"]
        )
        .fillna({"text": "", "text_length": 0})
        .withColumn("fetch_error", error)
        .withColumnsRenamed({"fetched_at": "scraped_at", "fetch_error": "scrape_error"})
    )


def host_scrape_health(page_fetches: DataFrame) -> DataFrame:
    """Count each host's failed and empty-text downloads, and report its most frequent error."""
    host = url_host(F.col("url")).alias("host")
    text = extract_article_text(F.when(has_page(), F.col("html")))["text"].alias("text")
    host_stats = (
        truncate_text(page_fetches.select(host, "url", text))
        .groupBy("host")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("url").alias("urls"),
            F.count_if(F.col("text_length").isNull()).alias("failed"),
            F.count_if(F.col("text_length") == 0).alias("no_text"),
            F.avg("text_length").alias("avg_text_length"),
        )
    )
    error_counts = (
        page_fetches.filter(F.col("fetch_error").isNotNull())
        .groupBy(host, F.col("fetch_error").alias("top_error"))
        .count()
    )
    top_errors = first_per_key(
        error_counts, ["host"], [F.desc("count"), F.asc("top_error")]
    )
    return lookup(host_stats, top_errors.drop("count"), ["host"])
