"""Story collection queries for feeds, API items, pages and the raw JSON Lines folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import collection, feeds, items, main_content, pages, stories
from moodwire.plans import collect, fetch, reextract
from moodwire.queries import scratch
from moodwire.queries import sql_parts as sql
from moodwire.sources import jsonl
from moodwire.sources.dataset import read_table
from moodwire.sources.transports import RecordedItems, RecordedPages
from moodwire.workspace import new_folder


def feed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode feed snapshots into ranked story ids, limited to the default feed length."""
    snapshots = read_table(spark, sf_dir, "feed_snapshots")
    return feeds.feed_entries(snapshots, feeds.DEFAULT_FEED_LENGTH)


FEED_SCAN_SQL = f"SELECT * FROM {sql.FEED_ENTRIES} WHERE feed_rank < 1000"


def resolve_items(spark: SparkSession, sf_dir: str, feed: str = "top") -> DataFrame:
    """Return the latest item, of any type, for each of a feed's top-ranked ids."""
    ids = feeds.get_top_feed_ids(read_table(spark, sf_dir, "feed_snapshots"), feed)
    resolved = items.resolve_items(ids, read_table(spark, sf_dir, "api_items"))
    return resolved.select("id", "item_type", "title", "url", "score", "descendants")


RESOLVE_ITEMS_SQL = f"""
    SELECT id, item_type, title, url, score, descendants FROM {sql.LATEST_ITEMS}
    WHERE id IN (SELECT id FROM {sql.FEED_ENTRIES} WHERE feed = 'top' AND feed_rank < 1000)
"""


def linked_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return items whose latest fetched version is a story with a URL."""
    linked = items.get_linked_stories(read_table(spark, sf_dir, "api_items"))
    return linked.select(
        "id", "posted_by", "unix_time", "title", "url", "score", "descendants"
    )


LINKED_STORIES_SQL = f"""
    SELECT id, posted_by, unix_time, title, url, score, descendants
    FROM {sql.LATEST_ITEMS} WHERE {sql.IS_LINKED_STORY}
"""


def fetch_items_with_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch each item with up to three attempts and write the outcomes to a table."""
    item_columns = ("item_type", "title", "url", "score")
    recorded_items = read_table(spark, sf_dir, "api_items").select(
        "fetch_id", "id", "fetch_error", *item_columns
    )
    target = scratch.table(spark, "item-outcomes", ["id"])
    outcomes = fetch.fetch_items(recorded_items, RecordedItems(recorded_items), target)
    fields = (
        F.when(F.col("succeeded"), F.col(name)).alias(name) for name in item_columns
    )
    return outcomes.select(
        "id", "attempts", "succeeded", "fetch_id", "fetch_error", *fields
    )


FETCH_ITEMS_WITH_RETRY_SQL = """
    WITH calls AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_id)::INTEGER AS attempts,
               fetch_error IS NULL AS succeeded
        FROM api_items QUALIFY attempts <= 3
    )
    SELECT id, attempts, succeeded, fetch_id, fetch_error,
           CASE WHEN succeeded THEN item_type END AS item_type,
           CASE WHEN succeeded THEN title END AS title,
           CASE WHEN succeeded THEN url END AS url,
           CASE WHEN succeeded THEN score END AS score
    FROM calls WINDOW own AS (PARTITION BY id)
    QUALIFY attempts = coalesce(min(attempts) FILTER (succeeded) OVER own, max(attempts) OVER own)
"""


def fetch_linked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch each distinct story URL once and write the outcomes to a table."""
    outcomes = fetch.fetch_pages(
        items.get_linked_stories(read_table(spark, sf_dir, "api_items")),
        RecordedPages(read_table(spark, sf_dir, "page_fetches")),
        scratch.table(spark, "page-outcomes", ["url"]),
    )
    return outcomes.select("url", "stories", "succeeded", "html", "fetch_error")


FETCH_LINKED_PAGES_SQL = f"""
    SELECT url, stories, p.fetch_error IS NULL AND p.html IS NOT NULL AS succeeded,
           CASE WHEN succeeded THEN p.html END AS html,
           CASE WHEN NOT succeeded
                THEN coalesce(p.fetch_error, '{pages.NO_PAGE_ERROR}') END AS fetch_error
    FROM (SELECT url, count(*) AS stories FROM ({LINKED_STORIES_SQL}) GROUP BY url)
    LEFT JOIN (
        SELECT * FROM page_fetches QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)
    ) AS p USING (url)
"""


def extract_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract article text from raw HTML using the article, main and paragraph rules."""
    extracted = pages.extract_text(read_table(spark, sf_dir, "page_fetches"))
    return pages.truncate_text(extracted).drop("fetched_at")


def extract_main_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content and remove boilerplate, regardless of markup."""
    extracted = main_content.extract_main_content(
        read_table(spark, sf_dir, "page_fetches")
    )
    return extracted.drop("fetched_at")


def extract_site_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract article content from pages that include the full site template."""
    extracted = main_content.extract_main_content(
        read_table(spark, sf_dir, "site_pages")
    )
    return extracted.drop("fetched_at")


def attach_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join article text to each linked story, keeping failed fetches with their error."""
    linked = items.get_linked_stories(read_table(spark, sf_dir, "api_items"))
    joined = pages.attach_pages(linked, read_table(spark, sf_dir, "page_fetches"))
    return joined.select(
        "id", "title", "url", "text", "text_length", "scraped_at", "scrape_error"
    )


def collect_stories(
    spark: SparkSession,
    sf_dir: str,
    feed: str = "top",
    story_count: int = feeds.DEFAULT_FEED_LENGTH,
    records_per_file: int = jsonl.RECORDS_PER_FILE,
) -> DataFrame:
    """Ingest a feed's stories into JSON Lines files and read them back."""
    folder = new_folder(spark, "raw-stories")
    collect.collect_stories(
        read_table(spark, sf_dir, "feed_snapshots"),
        read_table(spark, sf_dir, "api_items"),
        read_table(spark, sf_dir, "page_fetches"),
        folder,
        feed,
        story_count,
        records_per_file=records_per_file,
    )
    return jsonl.read_stories(spark, folder)


def jsonl_append(
    spark: SparkSession, sf_dir: str, second_run_from: str = "2025-11-27"
) -> DataFrame:
    """Append two consecutive collection runs to the same raw folder and read it back."""
    folder = new_folder(spark, "raw-stories")
    raw_stories = read_table(spark, sf_dir, "raw_stories")
    for batch in stories.split_by_scrape_time(raw_stories, second_run_from):
        jsonl.append_stories(batch, folder)
    return jsonl.read_stories(spark, folder)


JSONL_APPEND_SQL = "SELECT * FROM raw_stories"


def jsonl_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and validate the raw folder into typed stories, quarantining invalid lines."""
    folder = scratch.prepare_raw_folder(spark, sf_dir)
    return jsonl.validate_folder(spark, folder, new_folder(spark, "validated-lines"))


JSONL_SCAN_SQL = f"SELECT * FROM {sql.parsed_lines_sql(allow_null_kids=False)}"


def jsonl_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the field names and JSON types in the raw lines and flag type conflicts."""
    return jsonl.profile_json_fields(read_table(spark, sf_dir, "story_lines"))


JSONL_FIELD_CENSUS_SQL = f"""
    WITH fields AS (
        SELECT line_id, file_name, field.key AS field_name,
               CASE WHEN field.type {sql.IS_INTEGER} THEN 'integer'
                    WHEN field.type = 'DOUBLE' THEN 'decimal'
                    WHEN field.type = 'VARCHAR' THEN 'string'
                    ELSE lower(field.type) END AS json_type
        FROM (SELECT *, {sql.strict_json_sql("line")} AS parsed FROM story_lines),
             json_each(parsed) AS field
        WHERE json_type(parsed) = 'OBJECT'
        QUALIFY field.id = max(field.id) OVER (PARTITION BY line_id, field.key)
    )
    SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
           min(line_id) AS first_line_id,
           count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_name) > 1 AS conflicting
    FROM fields GROUP BY field_name, json_type
"""


def reextract_raw_stories(
    spark: SparkSession, sf_dir: str, extractor: pages.Extractor = pages.extract_text
) -> DataFrame:
    """Rewrite the raw folder with re-extracted text, leaving all other fields unchanged."""
    lines = read_table(spark, sf_dir, "story_lines").select("line_id", "line")
    page_fetches = read_table(spark, sf_dir, "page_fetches")
    return reextract.reextract_stories(
        lines, page_fetches, new_folder(spark, "raw-stories"), extractor
    )


def latest_story_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate raw stories by id, keeping the latest version of each."""
    return stories.get_latest_versions(read_table(spark, sf_dir, "raw_stories"))


LATEST_STORY_VERSIONS_SQL = """
    SELECT id, scraped_at, score, descendants, posted_by, unix_time, title, url, text,
           count(*) OVER (PARTITION BY id) AS versions
    FROM raw_stories
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY scraped_at DESC, score DESC, descendants DESC,
                 posted_by, unix_time, title, url, text
    ) = 1
"""


def stage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and distinct stories at each stage: collected, eligible and classified."""
    return stories.stage_counts(
        read_table(spark, sf_dir, "raw_stories"),
        read_table(spark, sf_dir, "classified_stories"),
    )


STAGE_COUNTS_SQL = f"""
    SELECT 'collected' AS stage, count(*) AS row_count, count(DISTINCT id) AS story_count
    FROM raw_stories
    UNION ALL SELECT 'eligible', count(*), count(DISTINCT id) FROM {sql.ELIGIBLE_STORIES}
    UNION ALL SELECT 'classified', count(*), count(DISTINCT id) FROM {sql.ELIGIBLE_STORIES}
    WHERE id IN (SELECT id FROM classified_stories)
"""


def collection_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List feed stories that are not yet stored, with the next processing step for each."""
    return collection.backlog(
        read_table(spark, sf_dir, "feed_snapshots"),
        read_table(spark, sf_dir, "api_items"),
        read_table(spark, sf_dir, "page_fetches"),
        read_table(spark, sf_dir, "raw_stories"),
    )


COLLECTION_BACKLOG_SQL = f"""
    SELECT id,
           CASE WHEN item.fetch_id IS NULL THEN 'fetch_item'
                WHEN page.fetch_error IS NULL AND page.html IS NOT NULL THEN 'extract'
                ELSE 'fetch_page' END AS next_step,
           url, best_rank, last_listed
    FROM (
        SELECT id, min(feed_rank) AS best_rank, max(fetched_at) AS last_listed
        FROM {sql.FEED_ENTRIES} WHERE id NOT IN (SELECT id FROM raw_stories) GROUP BY id
    )
    LEFT JOIN {sql.LATEST_ITEMS} AS item USING (id)
    LEFT JOIN (
        SELECT * FROM page_fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
    ) AS page USING (url)
    WHERE item.fetch_id IS NULL OR {sql.IS_LINKED_STORY}
"""


def collection_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down the drop-off from requested stories to stored articles by feed and reason."""
    return collection.compute_collection_funnel(
        read_table(spark, sf_dir, "feed_snapshots"),
        read_table(spark, sf_dir, "api_items"),
        read_table(spark, sf_dir, "page_fetches"),
    )


def host_scrape_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fetch and text extraction failures by host."""
    return pages.host_scrape_health(read_table(spark, sf_dir, "page_fetches"))
