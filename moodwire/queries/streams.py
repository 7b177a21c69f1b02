"""Streaming jobs, each run over a dataset table until all available input is processed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import messages
from moodwire.plans import announce
from moodwire.queries import scratch
from moodwire.queries import sql_parts as sql
from moodwire.queries.classification import CLASSIFY_STORIES_SQL, load_sentiment_labels
from moodwire.sources.dataset import read_table, stream_table
from moodwire.sources.messages import MessageFolder
from moodwire.streaming import (
    decode,
    feed_stays,
    item_stats,
    live_listing,
    page_pairs,
    speed_layer,
)
from moodwire.streaming.runs import await_all
from moodwire.workspace import new_folder

DEFAULT_CUTOVER = datetime(2025, 11, 27, tzinfo=UTC)


def emit_article_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one new-article event to the speed layer per linked story fetched from the API."""
    topic = MessageFolder(spark, new_folder(spark, "article-topic"))
    announce.publish_new_article_events(read_table(spark, sf_dir, "api_items"), topic)
    return announce.read_article_events(topic)


EMIT_ARTICLE_EVENTS_SQL = f"""
    SELECT id, fetched_at AS emitted_at, to_timestamp(unix_time)::DATE::VARCHAR AS day,
           score AS upvotes, descendants AS comments,
           json_merge_patch(
               '{{}}', json_object('day', day, 'upvotes', upvotes, 'comments', comments)
           )::VARCHAR AS payload
    FROM api_items WHERE fetch_error IS NULL AND {sql.IS_LINKED_STORY} AND unix_time IS NOT NULL
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY id)
"""


def message_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure message lateness in days to determine when daily stats can be considered final."""
    return messages.compute_message_lateness(
        read_table(spark, sf_dir, "article_messages")
    )


MESSAGE_LATENESS_SQL = f"""
    SELECT (arrived_at::DATE - day)::INTEGER AS days_late, count(*) AS messages,
           count(DISTINCT day) AS days_affected,
           sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
    FROM (
        SELECT DISTINCT partition_no, msg_offset, arrived_at,
               {sql.strict_date_sql("(message ->> 'day')")} AS day
        FROM {sql.MESSAGE_OBJECTS}
    ) WHERE day IS NOT NULL GROUP BY 1
"""


def stream_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode and validate the message stream into typed events, quarantining invalid messages."""
    output_path = new_folder(spark, "decoded-messages")
    await_all(
        decode.start_decoding(
            _stream_messages(spark, sf_dir),
            output_path,
            scratch.create_stream_run(spark),
        )
    )
    decoded_df = decode.read_decoded(spark, output_path)
    return decoded_df.select(
        *messages.MESSAGE_KEY, "status", "day", "upvotes", "comments"
    )


STREAM_DECODE_SQL = f"SELECT * EXCLUDE (arrived_at) FROM {sql.DECODED_MESSAGES}"


def stream_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the daily article count and average upvotes and comments using only the stream."""
    target = scratch.table(spark, "daily-stats", ["day"])
    run = scratch.create_stream_run(spark)
    await_all(
        speed_layer.start_daily_stats(_stream_messages(spark, sf_dir), target, run)
    )
    return target.read()


_FIGURES = """day, count(*) AS article_count, avg(upvotes) AS avg_upvotes,
    avg(comments) AS avg_comments"""

STREAM_DAILY_STATS_SQL = f"SELECT {_FIGURES} FROM {sql.EVENTS} GROUP BY day"


def stream_redelivery_safe_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily stats from the stream, deduplicating redelivered messages."""
    target = scratch.table(spark, "daily-stats", ["day"])
    run = scratch.create_stream_run(spark)
    await_all(
        speed_layer.start_deduplicated_stats(
            _stream_messages(spark, sf_dir), target, run
        )
    )
    return target.read()


STREAM_REDELIVERY_SAFE_STATS_SQL = f"""
    SELECT {_FIGURES} FROM (SELECT DISTINCT * FROM {sql.EVENTS}) GROUP BY day
"""


def speed_layer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the published daily stats from the stream, using the batch values as a baseline."""
    target = scratch.published_days(spark, sf_dir)
    run = scratch.create_stream_run(spark)
    await_all(
        *speed_layer.start_speed_layer(_stream_messages(spark, sf_dir), target, run)
    )
    return target.read()


SPEED_LAYER_UPSERT_SQL = sql.incremental_stats_sql("published_days", sql.EVENTS)


def stream_cutover(
    spark: SparkSession, sf_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Combine the rebuilt batch stats with only the messages arriving at or after `cutover`."""
    target = scratch.table(spark, "published-days", ["day"])
    run = scratch.create_stream_run(spark)
    classified_df = read_table(spark, sf_dir, "classified_stories")
    messages_df = _stream_messages(spark, sf_dir)
    await_all(
        *speed_layer.start_after_cutover(
            classified_df, messages_df, cutover, target, run
        )
    )
    return target.read()


STREAM_CUTOVER_SQL = sql.incremental_stats_sql(
    sql.daily_stats_sql(
        f"(SELECT * FROM classified_stories WHERE date_published < '{DEFAULT_CUTOVER}')"
    ),
    f"(SELECT * FROM {sql.EVENTS} WHERE arrived_at >= '{DEFAULT_CUTOVER}')",
)


def stream_sliding_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate site activity and invalid messages over 1-hour windows sliding every 15 minutes."""
    target = scratch.table(spark, "activity", ["window_start"])
    run = scratch.create_stream_run(spark)
    await_all(
        speed_layer.start_sliding_activity(_stream_messages(spark, sf_dir), target, run)
    )
    return target.read()


STREAM_SLIDING_ACTIVITY_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(earlier) AS window_start,
           count(*) AS deliveries, count(day) AS articles, count(*) - count(day) AS unusable,
           TRY_CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS total_upvotes,
           TRY_CAST(coalesce(sum(comments), 0) AS BIGINT) AS total_comments
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {sql.DECODED_MESSAGES}) GROUP BY 1
"""


def stream_classify_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify incoming stories and upsert them into the URL-keyed article listing."""
    target = scratch.published_articles(spark, sf_dir)
    run = scratch.create_stream_run(spark)
    stories_df = stream_table(spark, sf_dir, "raw_stories")
    labels = load_sentiment_labels(spark, sf_dir)
    await_all(live_listing.start_classify_publish(stories_df, labels, target, run))
    return target.read()


STREAM_CLASSIFY_PUBLISH_SQL = f"""
    SELECT * FROM (
        SELECT * FROM published_articles
        UNION ALL
        SELECT url, date_published::DATE::VARCHAR, author, title, score, sentiment_label,
               sentiment_score
        FROM ({CLASSIFY_STORIES_SQL}) WHERE url <> '' AND date_published IS NOT NULL
    ) QUALIFY row_number() OVER (PARTITION BY url ORDER BY {sql.LISTING_ORDER}) = 1
"""


def stream_story_page_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join story fetches to subsequent page downloads, keeping unmatched fetches."""
    output_path = new_folder(spark, "story-pages")
    streams = (
        stream_table(spark, sf_dir, name) for name in ("api_items", "page_fetches")
    )
    await_all(
        page_pairs.start_pairing(
            *streams, output_path, scratch.create_stream_run(spark)
        )
    )
    return page_pairs.read_pairs(spark, output_path)


STREAM_STORY_PAGE_JOIN_SQL = f"""
    SELECT story.fetch_id AS item_fetch_id, page.fetch_id AS page_fetch_id, id, story.url,
           length(html) AS html_length
    FROM (SELECT * FROM api_items WHERE fetch_error IS NULL AND {sql.IS_LINKED_STORY}) AS story
    LEFT JOIN page_fetches AS page
        ON page.url = story.url AND page.fetch_error IS NULL AND html IS NOT NULL
        AND page.fetched_at BETWEEN story.fetched_at AND story.fetched_at + INTERVAL 10 MINUTES
"""


def stream_item_daily_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily stats directly from API fetches, using each item's latest vote count."""
    target = scratch.table(spark, "daily-stats", ["day"])
    run = scratch.create_stream_run(spark)
    await_all(
        item_stats.start_item_stats(
            stream_table(spark, sf_dir, "api_items"), target, run
        )
    )
    return target.read()


STREAM_ITEM_DAILY_STATS_SQL = f"""
    SELECT to_timestamp(unix_time)::DATE AS day, count(*) AS article_count,
           avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
    FROM {sql.LATEST_ITEMS} WHERE {sql.IS_LINKED_STORY} AND unix_time IS NOT NULL GROUP BY 1
"""


def stream_feed_stays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the snapshot stream to track how long stories remain on each feed."""
    slots_table = feed_stays.open_slots_table(spark, new_folder(spark, "feed-slots"))
    snapshots_df = stream_table(spark, sf_dir, "feed_snapshots")
    run = scratch.create_stream_run(spark)
    await_all(feed_stays.start_tracking(snapshots_df, slots_table, run))
    return feed_stays.read_stays(slots_table)


STREAM_FEED_STAYS_SQL = f"""
    SELECT feed, id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           count(*) AS sightings, min(feed_rank) AS best_rank
    FROM (
        SELECT *,
               count(*) FILTER (after_gap) OVER (PARTITION BY feed, id ORDER BY fetched_at) AS stay
        FROM (
            SELECT *, fetched_at - INTERVAL 60 MINUTES
                > lag(fetched_at) OVER (PARTITION BY feed, id ORDER BY fetched_at) AS after_gap
            FROM {sql.FEED_SIGHTINGS}
        )
    ) GROUP BY feed, id, stay
"""


def _stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "article_messages")
