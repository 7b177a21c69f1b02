"""Story classification, in Spark or via the model endpoint, and classified table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.operators import classify, endpoint, engagement
from moodwire.operators.entailment import build_entailment_scorer
from moodwire.operators.scorers import (
    MAX_LABELS,
    Label,
    Scorer,
    cue_word_scorer,
    load_labels,
)
from moodwire.operators.stories import get_eligible_stories
from moodwire.plans import classified, fetch, text_archive
from moodwire.queries import scratch
from moodwire.queries import sql_parts as sql
from moodwire.queries.collection import collect_stories
from moodwire.sources import jsonl
from moodwire.sources.dataset import read_table
from moodwire.sources.transports import RecordedEndpoint

_SENTIMENT = ("sentiment_label", "sentiment_score")


def load_sentiment_labels(spark: SparkSession, sf_dir: str) -> list[Label]:
    """Load the dataset's candidate labels for sentiment classification."""
    return load_labels(read_table(spark, sf_dir, "candidate_labels"), "sentiment")


def build_recorded_endpoint(spark: SparkSession, sf_dir: str) -> RecordedEndpoint:
    """Return a model endpoint that replays the dataset's recorded responses."""
    return RecordedEndpoint(read_table(spark, sf_dir, "model_replies"))


def classifiable_stories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stories with enough text to classify, projected to the classified table's columns."""
    return get_eligible_stories(read_table(spark, sf_dir, "raw_stories"))


CLASSIFIABLE_STORIES_SQL = f"SELECT * FROM {sql.ELIGIBLE_STORIES}"


def zero_shot_scores(
    spark: SparkSession,
    sf_dir: str,
    scorer: Scorer = cue_word_scorer,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Score every text against every set of candidate labels, best label first."""
    labels = load_labels(
        read_table(spark, sf_dir, "candidate_labels"), max_labels=max_labels
    )
    return classify.zero_shot_scores(
        read_table(spark, sf_dir, "raw_stories"), labels, scorer
    )


ZERO_SHOT_SCORES_SQL = f"""
    SELECT id, label_set, label_rank::INTEGER AS label_rank, label_text, share AS label_score
    FROM {sql.label_weights_sql("raw_stories")} WHERE text IS NOT NULL
"""


def classify_stories(
    spark: SparkSession, sf_dir: str, scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Classify eligible stories in Spark and store them without the text column."""
    table = scratch.table(spark, "classified-stories", ["id"])
    raw_stories = read_table(spark, sf_dir, "raw_stories")
    classified.classify_stories(
        raw_stories, load_sentiment_labels(spark, sf_dir), table, scorer
    )
    return table.read().drop("run_id")


CLASSIFY_STORIES_SQL = f"""
    SELECT id, author, date_published, title, url, score, descendants, kids,
           new_label AS sentiment_label, new_score AS sentiment_score
    FROM {sql.new_sentiment_sql(sql.ELIGIBLE_STORIES)}
"""


def zero_shot_entailment(
    spark: SparkSession, sf_dir: str, model_folder: str
) -> DataFrame:
    """Classify eligible stories by running an exported entailment model on the executors."""
    return classify_stories(spark, sf_dir, build_entailment_scorer(spark, model_folder))


def classify_long_articles(
    spark: SparkSession, sf_dir: str, scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Score full articles by passage to show the effect of truncating to the first passage."""
    stories = get_eligible_stories(read_table(spark, sf_dir, "raw_stories"))
    return classify.score_by_passage(
        stories, load_sentiment_labels(spark, sf_dir), scorer
    )


_PASSAGES = f"""(
    SELECT id, story_no, start, len(all_words[start + 1:start + 200]) AS size,
           array_to_string(all_words[start + 1:start + 200], ' ') AS text
    FROM (
        SELECT *, unnest(range(0, len(all_words), 200)) AS start
        FROM (
            SELECT id, row_number() OVER () AS story_no, {sql.words("text")} AS all_words
            FROM {sql.ELIGIBLE_STORIES}
        )
    )
)"""

CLASSIFY_LONG_ARTICLES_SQL = f"""
    SELECT id, label_id, count(*)::INTEGER AS passages, arg_min(share, start) AS first_score,
           max(share) AS max_score, sum(share * size) / sum(size) AS mean_score
    FROM {sql.label_weights_sql(_PASSAGES, "label_set = 'sentiment'")} GROUP BY story_no, id, label_id
"""


def remote_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score texts via the model endpoint and store each request's top label or failure reason."""
    return fetch.fetch_scores(
        read_table(spark, sf_dir, "raw_stories"),
        build_recorded_endpoint(spark, sf_dir),
        load_sentiment_labels(spark, sf_dir),
        scratch.table(spark, "remote-scores", ["id"]),
    )


REMOTE_SCORES_SQL = f"""
    SELECT id, status,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN top_label IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
           top_label, top_score
    FROM raw_stories LEFT JOIN {sql.LATEST_REPLIES} USING (id) WHERE {sql.HAS_CONTENT}
"""


def batch_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify stories in the raw folder via the endpoint and overwrite the classified table."""
    table = scratch.warehouse(spark).classified
    folder = scratch.prepare_raw_folder(spark, sf_dir)
    classified.classify_folder(
        spark, folder, build_recorded_endpoint(spark, sf_dir), table
    )
    return table.read().drop("run_id")


BATCH_CLASSIFY_SQL = f"""
    SELECT id, posted_by AS author, to_timestamp(unix_time) AS date_published, title, url, text,
           score, descendants, coalesce(kids, []) AS kids,
           CASE WHEN NOT {sql.HAS_CONTENT} THEN 'unknown' WHEN top_label IS NULL THEN 'error'
                WHEN contains(top_label, 'optimism') THEN 'optimistic'
                ELSE 'pessimistic' END AS sentiment_label,
           coalesce(CASE WHEN {sql.HAS_CONTENT} THEN top_score END, 0) AS sentiment_score
    FROM {sql.parsed_lines_sql(allow_null_kids=True)}
    LEFT JOIN {sql.LATEST_REPLIES} USING (id) WHERE {sql.IS_ELIGIBLE}
"""


def feed_to_daily_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect, classify and store stories, then aggregate engagement by day and label."""
    table = scratch.table(spark, "classified-stories", ["id"])
    raw_stories = collect_stories(
        spark, sf_dir, records_per_file=jsonl.ONE_FILE_PER_TASK
    )
    classified.classify_stories(
        raw_stories, load_sentiment_labels(spark, sf_dir), table
    )
    return engagement.compute_daily_sentiment(table.read())


def classify_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify and insert only the stories that are not yet in the classified table."""
    table = scratch.classified_stories(spark, sf_dir)
    raw_stories = read_table(spark, sf_dir, "raw_stories")
    run_id = classified.classify_new_stories(
        raw_stories, load_sentiment_labels(spark, sf_dir), table
    )
    is_new = (F.col("run_id") == run_id).alias("is_new")
    return table.read().select(
        "id", "author", "date_published", "url", "score", *_SENTIMENT, is_new
    )


CLASSIFY_INCREMENTAL_SQL = f"""
    SELECT id, author, date_published, url, score, sentiment_label, sentiment_score, false AS is_new
    FROM classified_stories
    UNION ALL
    SELECT id, author, date_published, url, score, sentiment_label, sentiment_score, true
    FROM ({CLASSIFY_STORIES_SQL}) WHERE id NOT IN (SELECT id FROM classified_stories)
"""


def retry_failed_classifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry endpoint requests for rows labelled `error` and update those rows in the table."""
    table = scratch.classified_stories(spark, sf_dir)
    run_id = classified.retry_failures(table, build_recorded_endpoint(spark, sf_dir))
    retried = (F.col("run_id") == run_id).alias("retried")
    return table.read().select(
        "id", "date_published", "url", "score", *_SENTIMENT, retried
    )


RETRY_FAILED_CLASSIFICATIONS_SQL = f"""
    SELECT s.id, date_published, url, score,
           CASE WHEN top_label IS NULL THEN s.sentiment_label
                WHEN contains(top_label, 'optimism') THEN 'optimistic'
                ELSE 'pessimistic' END AS sentiment_label,
           coalesce(top_score, s.sentiment_score) AS sentiment_score,
           s.sentiment_label = 'error' AS retried
    FROM classified_stories AS s
    LEFT JOIN {sql.LATEST_REPLIES} AS r ON r.id = s.id AND s.sentiment_label = 'error'
"""


def refresh_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the API's latest vote and comment counts into the classified table."""
    table = scratch.classified_stories(spark, sf_dir)
    run_id = classified.refresh_engagement(
        table, read_table(spark, sf_dir, "api_items")
    )
    changed = (F.col("run_id") == run_id).alias("changed")
    return table.read().select(
        "id", "date_published", "score", "descendants", *_SENTIMENT, changed
    )


REFRESH_ENGAGEMENT_SQL = f"""
    SELECT id, date_published, coalesce(i.score, s.score) AS score,
           coalesce(i.descendants, s.descendants) AS descendants, sentiment_label, sentiment_score,
           coalesce(i.score, s.score) IS DISTINCT FROM s.score
               OR coalesce(i.descendants, s.descendants) IS DISTINCT FROM s.descendants AS changed
    FROM classified_stories AS s LEFT JOIN {sql.LATEST_ITEMS} AS i USING (id)
"""


def offload_article_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive text missing from the raw stories, then drop the classified table's text column."""
    table = scratch.classified_stories(spark, sf_dir)
    archive = scratch.table(spark, "text-archive", text_archive.ARCHIVE_KEY)
    text_archive.offload_texts(table, read_table(spark, sf_dir, "raw_stories"), archive)
    return table.read().drop("run_id")


OFFLOAD_ARTICLE_TEXT_SQL = """
    SELECT * EXCLUDE (text), sha256(text) AS text_digest, length(text) AS text_length,
           CASE WHEN EXISTS (FROM raw_stories AS r WHERE r.id = c.id AND r.text = c.text)
                THEN 'raw' ELSE 'archive' END AS text_home
    FROM classified_stories AS c
"""


def scorer_agreement(
    spark: SparkSession, sf_dir: str, scorer: Scorer = cue_word_scorer
) -> DataFrame:
    """Rescore the classified table and compare with stored labels to evaluate a model change."""
    classified_stories = read_table(spark, sf_dir, "classified_stories")
    return classify.scorer_agreement(
        classified_stories, load_sentiment_labels(spark, sf_dir), scorer
    )


SCORER_AGREEMENT_SQL = f"""
    SELECT sentiment_label AS stored_label, new_label, count(*) AS article_count,
           count(*) / sum(count(*)) OVER (PARTITION BY sentiment_label) AS share,
           avg(sentiment_score) AS avg_stored_score, avg(new_score) AS avg_new_score
    FROM {sql.new_sentiment_sql("classified_stories")} GROUP BY sentiment_label, new_label
"""


def endpoint_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the model endpoint's daily request volume, failure counts and latency."""
    return endpoint.compute_endpoint_health(read_table(spark, sf_dir, "model_replies"))


ENDPOINT_HEALTH_SQL = """
    SELECT requested_at::DATE AS day, count(*) AS calls, count(DISTINCT story_id) AS stories,
           count(*) FILTER (status IS NULL) AS timeouts,
           count(*) FILTER (status NOT BETWEEN 200 AND 299) AS http_errors,
           count(*) FILTER (is_repeat) AS repeat_calls,
           list(latency_ms ORDER BY latency_ms)[(count(latency_ms) * 50 + 99) // 100] AS median_ms,
           list(latency_ms ORDER BY latency_ms)[(count(latency_ms) * 95 + 99) // 100] AS p95_ms
    FROM (
        SELECT *, reply_id > min(reply_id) OVER (PARTITION BY story_id) AS is_repeat
        FROM model_replies
    ) GROUP BY 1
"""
