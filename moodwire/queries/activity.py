"""Site activity queries: feed ranking history, vote growth, reposts and discussions."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import feeds, items, reposts, threads
from moodwire.queries import sql_parts as sql
from moodwire.queries.classification import load_sentiment_labels
from moodwire.sources.dataset import read_table

_SUREST_LABELS = """(
    SELECT id, first(sentiment_label ORDER BY sentiment_score DESC, sentiment_label) AS surest
    FROM classified_stories GROUP BY id
)"""


def feed_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each story's first and last appearance and its rank statistics, per feed."""
    return feeds.compute_feed_tenure(read_table(spark, sf_dir, "feed_snapshots"))


FEED_TENURE_SQL = f"""
    SELECT feed, id, count(*) AS sightings, min(fetched_at) AS first_seen,
           max(fetched_at) AS last_seen, min(feed_rank) AS best_rank,
           first(fetched_at ORDER BY feed_rank, fetched_at) AS best_at, avg(feed_rank) AS avg_rank,
           last(feed_rank ORDER BY fetched_at, snapshot_id) AS last_rank
    FROM {sql.FEED_SIGHTINGS} GROUP BY feed, id
"""


def feed_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feed's share of new entries by polling interval, to tune polling frequency."""
    return feeds.compute_feed_turnover(read_table(spark, sf_dir, "feed_snapshots"))


FEED_TURNOVER_SQL = f"""
    WITH polls AS (
        SELECT feed, fetched_at, list(DISTINCT id) AS ids
        FROM {sql.FEED_ENTRIES} GROUP BY snapshot_id, feed, fetched_at
        QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, fetched_at)
    ), steps AS (
        SELECT feed, ids, lag(ids) OVER own AS earlier,
               (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER own)) / 60e6 AS gap
        FROM polls WINDOW own AS (PARTITION BY feed ORDER BY fetched_at)
    )
    SELECT feed, list_filter([5, 15, 60, 360, 1440], lambda m: gap <= m)[1] AS within_minutes,
           count(*) AS polls, sum(len(ids))::BIGINT AS listed,
           sum(len(ids) - len(list_intersect(ids, earlier)))::BIGINT AS newly_listed,
           newly_listed / listed AS new_share
    FROM steps WHERE gap IS NOT NULL GROUP BY 1, 2
"""


def feed_exposure_by_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure whether optimistic or pessimistic articles get more of the top feed positions."""
    return feeds.compute_exposure_by_sentiment(
        read_table(spark, sf_dir, "feed_snapshots"),
        read_table(spark, sf_dir, "classified_stories"),
    )


FEED_EXPOSURE_BY_SENTIMENT_SQL = f"""
    SELECT feed, page_no, coalesce(surest, 'unclassified') AS sentiment_label,
           count(*) AS placements, count(DISTINCT id) AS stories,
           count(*) / sum(count(*)) OVER (PARTITION BY feed, page_no) AS share
    FROM (SELECT *, feed_rank // 30 + 1 AS page_no FROM {sql.FEED_ENTRIES})
    LEFT JOIN {_SUREST_LABELS} USING (id) GROUP BY 1, 2, 3
"""


def votes_at_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed entry with its vote and comment counts as of the snapshot time."""
    return feeds.votes_at_listing(
        read_table(spark, sf_dir, "feed_snapshots"),
        read_table(spark, sf_dir, "api_items"),
    )


VOTES_AT_LISTING_SQL = f"""
    SELECT snapshot_id, feed_rank, entry.id, reading.fetched_at AS read_at, score AS upvotes,
           descendants AS comments
    FROM {sql.FEED_ENTRIES} AS entry
    ASOF LEFT JOIN (
        SELECT * FROM api_items WHERE fetch_error IS NULL
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id, fetched_at)
    ) AS reading ON entry.id = reading.id AND entry.fetched_at >= reading.fetched_at
"""


def vote_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the vote growth rate by story age, to help decide when to collect stories."""
    return items.vote_growth(read_table(spark, sf_dir, "api_items"))


VOTE_GROWTH_SQL = """
    SELECT floor((micros - unix_time * 1000000) / 3600e6)::BIGINT AS age_hours,
           count(*) AS intervals, count(DISTINCT id) AS stories,
           sum(gained)::BIGINT AS votes_gained, sum(gained) / (sum(span) / 3600e6) AS votes_per_hour
    FROM (
        SELECT id, unix_time, epoch_us(fetched_at) AS micros,
               epoch_us(lead(fetched_at) OVER own) - micros AS span,
               lead(score) OVER own - score AS gained
        FROM api_items
        WHERE fetch_error IS NULL AND item_type = 'story' AND score IS NOT NULL
            AND unix_time IS NOT NULL
        WINDOW own AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
    ) WHERE span > 0 GROUP BY 1
"""


def repost_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the URLs submitted more than once, and whether their sentiment labels agree."""
    return reposts.repost_history(read_table(spark, sf_dir, "classified_stories"))


REPOST_HISTORY_SQL = f"""
    SELECT url, count(DISTINCT id) AS submissions, count(DISTINCT author) AS authors,
           min(date_published) AS first_published, max(date_published) AS last_published,
           first(id ORDER BY score DESC, id) AS best_id, max(score) AS best_upvotes,
           count(DISTINCT sentiment_label) FILTER ({sql.HAS_POLAR_SENTIMENT}) = 2 AS labels_disagree
    FROM classified_stories WHERE url <> '' GROUP BY url HAVING submissions > 1
"""


def repost_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster submissions connected by a shared URL or title, and sum their upvotes."""
    return reposts.repost_clusters(read_table(spark, sf_dir, "classified_stories"))


def comment_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each comment to its root story by following the parent chain."""
    return threads.find_comment_roots(read_table(spark, sf_dir, "api_items"))


COMMENT_ROOTS_SQL = f"""
    WITH RECURSIVE items AS {sql.LATEST_ITEMS}, tree AS (
        SELECT id, id AS root_id, item_type AS root_type, 0 AS depth
        FROM items WHERE item_type IS DISTINCT FROM 'comment'
        UNION ALL
        SELECT reply.id, root_id, root_type, depth + 1
        FROM items AS reply JOIN tree ON reply.parent = tree.id WHERE reply.item_type = 'comment'
    )
    SELECT id, root_id, root_type, depth
    FROM items LEFT JOIN tree USING (id) WHERE item_type = 'comment'
"""


def thread_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute thread stats from each story's reply tree and check the reported comment count."""
    return threads.compute_thread_stats(read_table(spark, sf_dir, "api_items"))


THREAD_SHAPES_SQL = f"""
    SELECT story.id, story.descendants AS reported_comments, count(depth) AS loaded_comments,
           story.descendants - count(depth) AS missing_comments,
           count(*) FILTER (depth = 1) AS direct_replies,
           count(DISTINCT reply.posted_by) AS commenters, coalesce(max(depth), 0) AS max_depth
    FROM {sql.LATEST_ITEMS} AS story
    LEFT JOIN ({COMMENT_ROOTS_SQL}) AS rooted ON rooted.root_id = story.id
    LEFT JOIN {sql.LATEST_ITEMS} AS reply ON reply.id = rooted.id
    WHERE story.item_type = 'story' GROUP BY story.id, story.descendants
"""


def discussion_mood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of comment sentiment for each article sentiment label."""
    return threads.compute_discussion_sentiment(
        read_table(spark, sf_dir, "api_items"),
        read_table(spark, sf_dir, "classified_stories"),
        load_sentiment_labels(spark, sf_dir),
    )


_COMMENTS_ON_ARTICLES = f"""(
    WITH RECURSIVE replies AS (
        SELECT * FROM {sql.LATEST_ITEMS} WHERE item_type = 'comment'
    ), tree AS (
        SELECT id, id AS root_id, surest FROM {_SUREST_LABELS} ANTI JOIN replies USING (id)
        UNION ALL
        SELECT replies.id, root_id, surest FROM replies JOIN tree ON parent = tree.id
    )
    SELECT root_id, surest, coalesce(text, '') AS text FROM tree JOIN replies USING (id)
)"""

DISCUSSION_MOOD_SQL = f"""
    SELECT surest AS article_label,
           CASE WHEN new_score = 0.5 THEN 'undecided' ELSE new_label END AS comment_label,
           count(*) AS comments, count(DISTINCT root_id) AS stories,
           avg(new_score) AS avg_confidence,
           count(*) / sum(count(*)) OVER (PARTITION BY surest) AS share
    FROM {sql.new_sentiment_sql(_COMMENTS_ON_ARTICLES)} GROUP BY surest, comment_label
"""
