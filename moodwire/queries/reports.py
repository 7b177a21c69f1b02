"""Sentiment and engagement reports on the classified table, by day, host and topic."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import engagement, rankings
from moodwire.operators.scorers import load_labels
from moodwire.queries import sql_parts as sql
from moodwire.sources.dataset import read_table

_DECIDED = f"(SELECT *, date_published::DATE AS day FROM classified_stories WHERE {sql.HAS_POLAR_SENTIMENT})"
_SUMMARY = """count(*) AS article_count, avg(sentiment_score) AS avg_confidence,
    avg(score) AS avg_upvotes, avg(descendants) AS avg_comments"""
_MOOD_COUNTS = """count(*) FILTER (sentiment_label = 'optimistic') AS optimistic,
    count(*) FILTER (sentiment_label = 'pessimistic') AS pessimistic"""


def sentiment_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare engagement metrics for optimistic and pessimistic articles."""
    return engagement.sentiment_engagement(
        read_table(spark, sf_dir, "classified_stories")
    )


SENTIMENT_ENGAGEMENT_SQL = f"""
    SELECT sentiment_label, {_SUMMARY}, sum(score)::BIGINT AS total_upvotes
    FROM {_DECIDED} GROUP BY sentiment_label
"""


def sentiment_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of sentiment labels, including failed classifications."""
    return engagement.compute_sentiment_distribution(
        read_table(spark, sf_dir, "classified_stories")
    )


SENTIMENT_DISTRIBUTION_SQL = """
    SELECT sentiment_label, count(*) AS article_count, avg(sentiment_score) AS avg_confidence,
           avg(score) AS avg_upvotes
    FROM classified_stories GROUP BY sentiment_label
"""


def engagement_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up engagement by day, by month and overall, per sentiment label and combined."""
    return engagement.engagement_rollup(read_table(spark, sf_dir, "classified_stories"))


ENGAGEMENT_ROLLUP_SQL = f"""
    SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
                ELSE 'all' END AS grain,
           coalesce(day::VARCHAR, month, 'all') AS period,
           coalesce(mood, 'both') AS sentiment_label,
           {_SUMMARY}, sum(score)::BIGINT AS total_upvotes
    FROM (SELECT *, strftime(day, '%Y-%m') AS month, sentiment_label AS mood FROM {_DECIDED})
    WHERE day IS NOT NULL GROUP BY ROLLUP (month, day), ROLLUP (mood) HAVING count(*) > 0
"""


def daily_sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day optimistic share, filling in missing dates."""
    return engagement.compute_sentiment_trend(
        read_table(spark, sf_dir, "classified_stories")
    )


DAILY_SENTIMENT_TREND_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM {_DECIDED}
    ), days AS (
        SELECT day, {_MOOD_COUNTS}, count(sentiment_label) AS total,
               coalesce(sum(score) FILTER (sentiment_label = 'optimistic'), 0)
                   / nullif(sum(score), 0) AS upvote_share
        FROM calendar LEFT JOIN {_DECIDED} USING (day) GROUP BY day
    )
    SELECT day, optimistic, pessimistic, optimistic / nullif(total, 0) AS optimistic_share,
           sum(optimistic) OVER week / nullif(sum(total) OVER week, 0) AS optimistic_share_7d,
           upvote_share
    FROM days WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)
"""


def confidence_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket articles by model confidence and compute the share retained at each threshold."""
    return engagement.compute_confidence_bands(
        read_table(spark, sf_dir, "classified_stories")
    )


CONFIDENCE_BANDS_SQL = f"""
    SELECT sentiment_label, band, count(*) AS article_count, avg(score) AS avg_upvotes,
           sum(count(*)) OVER (own ORDER BY band DESC) / sum(count(*)) OVER own AS kept_share
    FROM (
        SELECT *, least(floor(sentiment_score * 20), 19)::INTEGER AS band
        FROM {_DECIDED} WHERE sentiment_score BETWEEN 0 AND 1
    ) GROUP BY sentiment_label, band WINDOW own AS (PARTITION BY sentiment_label)
"""


def engagement_gap_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Welch's t-statistic per week for the engagement gap between sentiment labels."""
    return engagement.engagement_gap_test(
        read_table(spark, sf_dir, "classified_stories")
    )


ENGAGEMENT_GAP_TEST_SQL = f"""
    SELECT week, metric, count(o) AS n_optimistic, count(p) AS n_pessimistic,
           avg(o) AS mean_optimistic, avg(p) AS mean_pessimistic,
           (avg(o) - avg(p))
               / nullif(sqrt(var_samp(o) / count(o) + var_samp(p) / count(p)), 0) AS t_statistic
    FROM (
        SELECT *, CASE WHEN sentiment_label = 'optimistic' THEN amount END AS o,
               CASE WHEN sentiment_label = 'pessimistic' THEN amount END AS p
        FROM (
            SELECT date_trunc('week', day)::DATE AS week, sentiment_label,
                   unnest(['upvotes', 'comments']) AS metric, unnest([score, descendants]) AS amount
            FROM {_DECIDED} WHERE day IS NOT NULL
        )
    ) GROUP BY week, metric
"""


def topic_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare sentiment labels by topic, to check whether unrelated topics dilute the result."""
    topics = load_labels(read_table(spark, sf_dir, "candidate_labels"), "topic")
    return engagement.compute_topic_sentiment(
        read_table(spark, sf_dir, "classified_stories"), topics
    )


TOPIC_SENTIMENT_SQL = f"""
    SELECT CASE WHEN weight > 1 THEN label_text ELSE 'none' END AS topic, sentiment_label,
           {_SUMMARY}
    FROM {sql.label_weights_sql(_DECIDED, "label_set = 'topic'")} WHERE label_rank = 1 GROUP BY 1, 2
"""


def host_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate article volume, sentiment and engagement by host."""
    return engagement.host_sentiment(read_table(spark, sf_dir, "classified_stories"))


HOST_SENTIMENT_SQL = f"""
    SELECT {sql.HOST} AS host, count(*) AS article_count, count(DISTINCT author) AS authors,
           {_MOOD_COUNTS}, optimistic / nullif(optimistic + pessimistic, 0) AS optimistic_share,
           avg(score) AS avg_upvotes, avg(descendants) AS avg_comments
    FROM classified_stories GROUP BY 1
"""


def author_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate story count, sentiment, upvotes and longest posting streak by author."""
    return engagement.author_profiles(read_table(spark, sf_dir, "classified_stories"))


AUTHOR_PROFILES_SQL = f"""
    WITH kept AS (
        SELECT *, date_published::DATE AS day FROM classified_stories WHERE author IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY author, id
            ORDER BY score DESC, sentiment_score DESC, date_published, sentiment_label
        ) = 1
    ), streaks AS (
        SELECT author, count(DISTINCT day) AS days
        FROM (
            SELECT *, day - dense_rank() OVER (PARTITION BY author ORDER BY day)::INTEGER AS start
            FROM kept
        ) GROUP BY author, start
    )
    SELECT author, count(*) AS stories, {_MOOD_COUNTS},
           coalesce(sum(score), 0)::BIGINT AS total_upvotes,
           first(id ORDER BY score DESC, id) AS best_id, count(DISTINCT day) AS active_days,
           (SELECT max(days) FROM streaks WHERE streaks.author = kept.author) AS longest_streak
    FROM kept GROUP BY author
"""


def top_articles_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most upvoted articles per day and label (optimistic or pessimistic)."""
    return rankings.top_articles_per_day(
        read_table(spark, sf_dir, "classified_stories")
    )


TOP_ARTICLES_PER_DAY_SQL = f"""
    SELECT day, sentiment_label,
           row_number() OVER (
               PARTITION BY day, sentiment_label ORDER BY score DESC, id, url, title
           )::INTEGER AS place,
           id, url, title, score AS upvotes
    FROM (
        SELECT * FROM {_DECIDED} WHERE day IS NOT NULL AND score IS NOT NULL AND url <> ''
        QUALIFY row_number() OVER (
            PARTITION BY day, sentiment_label, url ORDER BY score DESC, id, title
        ) = 1
    ) QUALIFY place <= 10
"""


def sentiment_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the words that best distinguish optimistic and pessimistic articles by lift."""
    return rankings.rank_sentiment_terms(
        read_table(spark, sf_dir, "classified_stories")
    )


SENTIMENT_TERMS_SQL = f"""
    WITH totals AS (SELECT {_MOOD_COUNTS} FROM classified_stories), counted AS (
        SELECT word, {_MOOD_COUNTS}
        FROM (
            SELECT sentiment_label, unnest(list_distinct({sql.words("text")})) AS word
            FROM {_DECIDED}
        ) GROUP BY word HAVING count(*) >= 20
    ), sides AS (
        SELECT word, unnest(['optimistic', 'pessimistic']) AS sentiment_label,
               unnest([optimistic, pessimistic]) AS own_rows,
               unnest([pessimistic, optimistic]) AS other_rows,
               unnest((SELECT [optimistic, pessimistic] FROM totals)) AS own_total,
               unnest((SELECT [pessimistic, optimistic] FROM totals)) AS other_total
        FROM counted
    )
    SELECT sentiment_label,
           row_number() OVER (
               PARTITION BY sentiment_label ORDER BY (own_rows + 1) / (other_rows + 1) DESC, word
           )::INTEGER AS place,
           word, own_rows, other_rows,
           ((own_rows + 1) / (own_total + 2)) / ((other_rows + 1) / (other_total + 2)) AS lift
    FROM sides QUALIFY place <= 50
"""


def trending_title_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top title words by frequency relative to the previous seven days."""
    return rankings.trending_title_words(
        read_table(spark, sf_dir, "classified_stories")
    )


TRENDING_TITLE_WORDS_SQL = f"""
    WITH counted AS (
        SELECT day, word, count(DISTINCT id) AS stories
        FROM (
            SELECT id, date_published::DATE AS day, unnest({sql.words("title")}) AS word
            FROM classified_stories WHERE date_published IS NOT NULL
        ) GROUP BY day, word
    ), compared AS (
        SELECT today.*, coalesce(sum(earlier.stories), 0)::BIGINT AS prior_stories
        FROM counted AS today LEFT JOIN counted AS earlier
            ON earlier.word = today.word AND today.day - earlier.day BETWEEN 1 AND 7
        WHERE today.stories >= 2 GROUP BY ALL
    )
    SELECT day,
           row_number() OVER (
               PARTITION BY day ORDER BY surge DESC, stories DESC, word
           )::INTEGER AS place,
           word, stories, prior_stories, surge
    FROM (SELECT *, 7 * stories / (prior_stories + 7) AS surge FROM compared) QUALIFY place <= 10
"""
