"""Serving layer queries: derived tables, published tables and the wide-column store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import cells, daily, listing, stories
from moodwire.plans import late_days, retract, serving, summaries
from moodwire.queries import scratch
from moodwire.queries import sql_parts as sql
from moodwire.queries.classification import BATCH_CLASSIFY_SQL, build_recorded_endpoint
from moodwire.sources.dataset import read_table, register_table
from moodwire.workspace import new_folder

DEFAULT_DAY = "2025-12-05"
DEFAULT_FIRST_RUN = datetime(2025, 11, 27, tzinfo=UTC)


def build_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the article count, average upvotes and average comments per day."""
    warehouse = scratch.warehouse(spark)
    register_table(spark, sf_dir, "classified_stories", warehouse.classified.name)
    return serving.build_daily_stats(warehouse.classified, warehouse.daily_stats)


BUILD_DAILY_STATS_SQL = f"""
    SELECT * REPLACE (day::DATE AS day) FROM {sql.daily_stats_sql("classified_stories")}
"""


def build_daily_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize dated articles with their sentiment, excluding the text column."""
    warehouse = scratch.warehouse(spark)
    register_table(spark, sf_dir, "classified_stories", warehouse.classified.name)
    return serving.build_daily_articles(warehouse.classified, warehouse.daily_articles)


BUILD_DAILY_ARTICLES_SQL = """
    SELECT date_published::DATE AS day, author, title, score AS upvotes, sentiment_label,
           sentiment_score AS classification_confidence, url
    FROM classified_stories WHERE date_published IS NOT NULL
"""


def publish_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert recomputed daily stats into the published table keyed by day."""
    target = scratch.published_days(spark, sf_dir)
    updates_df = daily.daily_stats(read_table(spark, sf_dir, "classified_stories"))
    serving.publish_daily_stats(updates_df, target)
    return target.read()


PUBLISH_DAILY_STATS_SQL = f"""
    WITH fresh AS {sql.daily_stats_sql("classified_stories")}
    SELECT * FROM fresh UNION ALL SELECT * FROM published_days ANTI JOIN fresh USING (day)
"""


def publish_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate classified articles by URL and upsert them into the published table."""
    target = scratch.published_articles(spark, sf_dir)
    updates_df = listing.daily_articles(read_table(spark, sf_dir, "classified_stories"))
    serving.publish_articles(updates_df, target)
    return target.read()


PUBLISH_ARTICLES_SQL = f"""
    WITH fresh AS (
        SELECT url, day::VARCHAR AS day, * EXCLUDE (url, day) FROM ({BUILD_DAILY_ARTICLES_SQL})
        WHERE url <> ''
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY {sql.LISTING_ORDER}) = 1
    )
    SELECT * FROM fresh UNION ALL SELECT * FROM published_articles ANTI JOIN fresh USING (url)
"""


def batch_layer_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all batch stages from the raw folder and summarize both published tables."""
    days_table = scratch.published_days(spark, sf_dir)
    articles_table = scratch.published_articles(spark, sf_dir)
    serving.rebuild_batch_layer(
        scratch.prepare_raw_folder(spark, sf_dir),
        build_recorded_endpoint(spark, sf_dir),
        scratch.warehouse(spark),
        days_table,
        articles_table,
    )
    return listing.summarize_published_tables(days_table.read(), articles_table.read())


BATCH_LAYER_REBUILD_SQL = f"""
    WITH classified_stories AS ({BATCH_CLASSIFY_SQL})
    SELECT day, article_count, avg_upvotes, avg_comments, count(url) AS listed,
           count(*) FILTER (sentiment_label = 'optimistic') AS optimistic,
           count(*) FILTER (sentiment_label = 'pessimistic') AS pessimistic
    FROM ({PUBLISH_DAILY_STATS_SQL}) FULL JOIN ({PUBLISH_ARTICLES_SQL}) USING (day)
    WHERE day IS NOT NULL GROUP BY ALL
"""


def reopen_stored_tables(
    spark: SparkSession, sf_dir: str, first_run: datetime = DEFAULT_FIRST_RUN
) -> DataFrame:
    """Reopen the batch tables from storage across runs, including after an interrupted run.

    Each run uses its own catalog database to simulate a new process. The first writes stories
    published before `first_run`, the second all stories, and the third stages but never commits.
    """
    all_stories_df = read_table(spark, sf_dir, "classified_stories")
    initial_df = all_stories_df.filter(F.col("date_published") < first_run)
    location = new_folder(spark, "warehouse")
    for df in (initial_df, all_stories_df):
        warehouse = scratch.warehouse(spark, location)
        warehouse.classified.replace(df)
        serving.build_daily_stats(
            warehouse.classified, warehouse.daily_stats, replace=True
        )
        serving.build_daily_articles(
            warehouse.classified, warehouse.daily_articles, replace=True
        )
    interrupted = scratch.warehouse(spark, location)
    interrupted.classified.stage(initial_df)
    interrupted.daily_stats.stage(daily.daily_stats(initial_df))
    interrupted.daily_articles.stage(
        serving.repartition_by_day(listing.daily_articles(initial_df))
    )
    return scratch.warehouse(spark, location).overview()


REOPEN_STORED_TABLES_SQL = """
    SELECT date_published::DATE AS day, count(*) AS classified_rows,
           sum(length(text))::BIGINT AS text_length,
           nullif(count(date_published), 0) AS article_count,
           avg(score) FILTER (dated) AS avg_upvotes,
           avg(descendants) FILTER (dated) AS avg_comments,
           count(date_published) AS listed,
           count(*) FILTER (dated AND sentiment_label = 'optimistic') AS optimistic,
           count(*) FILTER (dated AND sentiment_label = 'pessimistic') AS pessimistic
    FROM (SELECT *, date_published IS NOT NULL AS dated FROM classified_stories) GROUP BY 1
"""


def retract_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove deleted or unlinked stories from the stored tables and summarize the result by day."""
    classified_table = scratch.classified_stories(spark, sf_dir)
    days_table = scratch.table(spark, "published-days", ["day"])
    articles_table = serving.open_published_articles(
        spark, new_folder(spark, "published-articles")
    )
    serving.publish_daily_stats(daily.daily_stats(classified_table.read()), days_table)
    serving.publish_articles(
        listing.daily_articles(classified_table.read()), articles_table
    )
    original_days_df = days_table.read().select("day")

    api_items_df = read_table(spark, sf_dir, "api_items")
    removed_df = retract.retract_stories(
        api_items_df, classified_table, days_table, articles_table
    )
    listing_aggs = [
        F.count("*").alias("listed"),
        F.sum("upvotes").alias("listed_upvotes"),
    ]
    return (
        original_days_df.join(
            removed_df.groupBy("day").agg(F.count("*").alias("removed")), "day", "left"
        )
        .join(days_table.read(), "day", "left")
        .join(articles_table.read().groupBy("day").agg(*listing_aggs), "day", "left")
        .fillna(0, ["removed", "listed", "listed_upvotes"])
    )


RETRACT_STORIES_SQL = f"""
    WITH remaining AS (
        SELECT * FROM classified_stories ANTI JOIN (
            SELECT id FROM {sql.LATEST_ITEMS} WHERE ({sql.IS_LINKED_STORY}) IS NOT TRUE
        ) USING (id)
    ), listing AS (
        SELECT date_published::DATE::VARCHAR AS day, score AS upvotes,
               sentiment_score AS classification_confidence
        FROM remaining WHERE url <> '' AND date_published IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY {sql.LISTING_ORDER}) = 1
    )
    SELECT day, earlier.article_count - coalesce(later.article_count, 0) AS removed,
           later.article_count, later.avg_upvotes, later.avg_comments,
           coalesce(listed, 0) AS listed, coalesce(upvotes, 0)::BIGINT AS listed_upvotes
    FROM {sql.daily_stats_sql("classified_stories")} AS earlier
    LEFT JOIN {sql.daily_stats_sql("remaining")} AS later USING (day)
    LEFT JOIN (
        SELECT day, count(*) AS listed, sum(upvotes) AS upvotes FROM listing GROUP BY day
    ) USING (day)
"""


def merge_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a batch of new articles into the published daily stats without rescanning history."""
    new_stories_df = stories.get_eligible_stories(
        read_table(spark, sf_dir, "raw_stories")
    )
    return daily.merge_daily_stats(
        read_table(spark, sf_dir, "published_days"), new_stories_df
    )


MERGE_DAILY_STATS_SQL = sql.incremental_stats_sql(
    "published_days",
    f"""(
        SELECT date_published::DATE::VARCHAR AS day, score AS upvotes, descendants AS comments
        FROM {sql.ELIGIBLE_STORIES} WHERE date_published IS NOT NULL
    )""",
)


def refresh_late_days(
    spark: SparkSession, sf_dir: str, second_load_from: str = "2025-11-27"
) -> DataFrame:
    """Apply two loads of late-arriving stories, updating the stored stats of affected days only."""
    classified_df = read_table(spark, sf_dir, "classified_stories")
    table = scratch.table(spark, "daily-sums", ["day"])
    late_days.initialize_table(classified_df, table)
    loads = stories.split_by_scrape_time(
        read_table(spark, sf_dir, "raw_stories"), second_load_from
    )
    for load_name, load_df in zip(("first", "second"), loads):
        late_days.apply_load(load_name, load_df, classified_df, table)
    return late_days.read_daily_stats(table)


REFRESH_LATE_DAYS_SQL = f"""
    SELECT date_published::DATE AS day, count(*) AS article_count,
           count(*) FILTER (is_late) AS late_count, avg(score) AS avg_upvotes,
           avg(descendants) AS avg_comments
    FROM (
        SELECT date_published, score, descendants, false AS is_late FROM classified_stories
        UNION ALL
        SELECT date_published, score, descendants, true
        FROM {sql.ELIGIBLE_STORIES} ANTI JOIN classified_stories USING (id)
    ) WHERE date_published IS NOT NULL GROUP BY 1
"""


def published_day_listing(
    spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Return one day's typed article rows from the published table, ordered by URL."""
    return listing.get_articles_for_day(
        read_table(spark, sf_dir, "published_articles"), day
    )


PUBLISHED_DAY_LISTING_SQL = (
    f"SELECT * FROM published_articles WHERE day = '{DEFAULT_DAY}'"
)


def preview_articles(
    spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY, limit: int = 3
) -> DataFrame:
    """Return the first `limit` published articles for a day, ordered by URL."""
    published_df = read_table(spark, sf_dir, "published_articles")
    return listing.preview_table(
        published_df, "url", limit, ["url", "title", "author", "upvotes"], {"day": day}
    )


PREVIEW_ARTICLES_SQL = f"""
    SELECT url, title, author, upvotes FROM ({PUBLISHED_DAY_LISTING_SQL}) ORDER BY url LIMIT 3
"""


def count_listing_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each day's article count with the row count of its URL-keyed listing."""
    return listing.reconcile_listing_counts(
        read_table(spark, sf_dir, "classified_stories")
    )


COUNT_LISTING_GAP_SQL = f"""
    SELECT day, count(*) AS article_count, count(*) - count(link) AS without_url,
           count(link) - count(DISTINCT link) AS same_day_repeats,
           count(DISTINCT link) FILTER (day < last_day) AS moved_later,
           count(DISTINCT link) FILTER (day = last_day) AS listed
    FROM (
        SELECT day, nullif(url, '') AS link, max(day) OVER (PARTITION BY url) AS last_day
        FROM ({BUILD_DAILY_ARTICLES_SQL})
    ) GROUP BY day
"""


def published_stats_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the published daily stats with stats recomputed from the classified table."""
    return daily.compute_stats_drift(
        read_table(spark, sf_dir, "classified_stories"),
        read_table(spark, sf_dir, "published_days"),
    )


PUBLISHED_STATS_DRIFT_SQL = f"""
    SELECT day,
           CASE WHEN p.n IS NULL THEN 'unpublished' WHEN b.n IS NULL THEN 'orphan'
                WHEN b.n = p.n AND coalesce(abs(b.u - p.u) <= 1e-6, b.u IS NULL AND p.u IS NULL)
                     AND coalesce(abs(b.c - p.c) <= 1e-6, b.c IS NULL AND p.c IS NULL)
                THEN 'match' ELSE 'drift' END AS status,
           b.n AS batch_count, p.n AS published_count,
           b.u AS batch_avg_upvotes, p.u AS published_avg_upvotes,
           b.c AS batch_avg_comments, p.c AS published_avg_comments
    FROM {sql.daily_stats_sql("classified_stories")} AS b(day, n, u, c)
    FULL JOIN published_days AS p(day, n, u, c) USING (day)
"""

_READABLE_CELLS = """(
    SELECT * FROM store_cells
    WHERE row_key <> '' AND column_name IS NOT NULL AND cell_value IS NOT NULL
)"""

_NEWEST_CELLS = f"""(
    SELECT *, count(*) OVER cell AS versions, try(decode(cell_value)) AS text
    FROM {_READABLE_CELLS} WINDOW cell AS (PARTITION BY store_name, row_key, column_name)
    QUALIFY row_number() OVER (cell ORDER BY written_at DESC, cell_id DESC) = 1
)"""

_AS_DECIMAL = r"""CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN TRY_CAST(text AS DOUBLE) END"""


def cells_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot both published tables into encoded cells for bulk loading."""
    day_cells_df = cells.export_cells(
        read_table(spark, sf_dir, "published_days"), cells.DAYS, "day"
    )
    articles_df = read_table(spark, sf_dir, "published_articles")
    return day_cells_df.unionByName(
        cells.export_cells(articles_df, cells.ARTICLES, "url")
    )


CELLS_EXPORT_SQL = """
    SELECT store_name, row_key, 'metrics:' || field AS column_name,
           CASE WHEN field IN ('article_count', 'upvotes') THEN text::BIGINT::BIT::BLOB
                ELSE encode(text) END AS cell_value
    FROM (
        SELECT 'days' AS store_name, day AS row_key, field, text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM published_days)
        UNPIVOT (text FOR field IN (article_count, avg_upvotes, avg_comments))
        UNION ALL
        SELECT 'articles', url, field, text
        FROM (SELECT COLUMNS(*)::VARCHAR FROM published_articles)
        UNPIVOT (
            text FOR field
            IN (day, author, title, upvotes, sentiment_label, classification_confidence)
        )
    )
"""


def cell_store_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the puts and deletes needed to sync the cell store with the published tables."""
    stored_cells_df = read_table(spark, sf_dir, "store_cells")
    return cells.compute_pending_writes(cells_export(spark, sf_dir), stored_cells_df)


CELL_STORE_SYNC_SQL = f"""
    WITH wanted AS ({CELLS_EXPORT_SQL}), stored AS {_NEWEST_CELLS}
    SELECT store_name, row_key, column_name, 'put' AS action, cell_value
    FROM wanted ANTI JOIN stored USING (store_name, row_key, column_name, cell_value)
    UNION ALL
    SELECT store_name, row_key, column_name, 'delete', NULL
    FROM (SELECT * FROM stored SEMI JOIN wanted USING (store_name, row_key))
    ANTI JOIN wanted USING (store_name, row_key, column_name)
"""


def cells_to_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the typed article table from the store's versioned binary cells."""
    return cells.build_article_rows(read_table(spark, sf_dir, "store_cells"))


def stats_for_day(
    spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Look up one day's article count and averages in the cell store, ready for display."""
    return cells.stats_for_day(read_table(spark, sf_dir, "store_cells"), day)


def articles_for_day(
    spark: SparkSession, sf_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """List one day's articles with their sentiment from the cell store, ready for display."""
    return cells.articles_for_day(read_table(spark, sf_dir, "store_cells"), day)


def resolve_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each stored row's display fields across legacy and current column families."""
    return cells.resolve_fields(read_table(spark, sf_dir, "store_cells"))


def compact_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the store dump to the latest version of each cell and write the result."""
    target = scratch.table(spark, "compacted-cells", cells.CELL_KEY)
    return summaries.compact_store(read_table(spark, sf_dir, "store_cells"), target)


COMPACT_CELLS_SQL = f"""
    SELECT store_name, row_key, column_name, cell_id, written_at, cell_value, versions
    FROM {_NEWEST_CELLS}
"""


def cell_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert cell versions into validity intervals for point-in-time queries."""
    return cells.build_version_history(read_table(spark, sf_dir, "store_cells"))


CELL_HISTORY_SQL = f"""
    WITH kept AS (
        SELECT store_name, row_key, column_name, written_at,
               arg_max(cell_value, cell_id) AS cell_value
        FROM {_READABLE_CELLS} GROUP BY ALL
    ), changes AS (
        SELECT *, row_number() OVER (cell ORDER BY written_at) AS n, count(*) OVER cell AS total
        FROM kept WINDOW cell AS (PARTITION BY store_name, row_key, column_name)
        QUALIFY cell_value IS DISTINCT FROM lag(cell_value) OVER (cell ORDER BY written_at)
    )
    SELECT store_name, row_key, column_name, written_at AS valid_from,
           lead(written_at) OVER cell AS valid_to, cell_value,
           coalesce(lead(n) OVER cell, total + 1) - n AS versions
    FROM changes WINDOW cell AS (PARTITION BY store_name, row_key, column_name ORDER BY n)
"""


def cell_store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find published articles whose cells are missing, misaligned or incorrectly encoded."""
    return cells.audit_articles(read_table(spark, sf_dir, "store_cells"))


CELL_STORE_AUDIT_SQL = f"""
    WITH newest AS (SELECT * FROM {_NEWEST_CELLS} WHERE store_name = 'articles')
    SELECT row_key, column_name,
           CASE WHEN cell_id IS NULL THEN 'missing' ELSE 'invalid' END AS problem, cell_id
    FROM (
        SELECT DISTINCT row_key, 'metrics:' || unnest(
            ['day', 'upvotes', 'sentiment_label', 'classification_confidence']
        ) AS column_name
        FROM newest
    ) LEFT JOIN newest USING (row_key, column_name)
    WHERE CASE column_name
        WHEN 'metrics:day' THEN {sql.strict_date_sql("text")} IS NOT NULL
        WHEN 'metrics:upvotes'
            THEN cell_id IS NULL OR regexp_full_match(hex(cell_value), '00.{{14}}')
        WHEN 'metrics:sentiment_label'
            THEN text IN ('optimistic', 'pessimistic', 'unknown', 'error')
        ELSE {_AS_DECIMAL} BETWEEN 0 AND 1
    END IS NOT TRUE
"""
