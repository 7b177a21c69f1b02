"""Approximate aggregations, sampling and machine learning queries over the stories."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.learning import sentiment, topics, upvotes
from moodwire.operators import estimates
from moodwire.operators.stories import get_eligible_stories
from moodwire.plans.summaries import update_reach_sketches
from moodwire.queries import scratch
from moodwire.queries import sql_parts as sql
from moodwire.queries.classification import load_sentiment_labels
from moodwire.sources.dataset import read_table
from moodwire.workspace import new_folder

DEFAULT_TRAIN_BEFORE = datetime(2025, 11, 27, tzinfo=UTC)


def approx_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct authors and URLs by day, by month and overall from stored sketches."""
    classified = read_table(spark, sf_dir, "classified_stories")
    sketches = update_reach_sketches(
        classified, scratch.table(spark, "reach-sketches", ["day"])
    )
    return estimates.estimate_reach_by_period(sketches)


def approx_engagement_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of upvotes and comments, as viral stories skew means."""
    return estimates.estimate_engagement_quantiles(
        read_table(spark, sf_dir, "classified_stories")
    )


def approx_frequent_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent hosts (heavy hitters) per sentiment label without counting every host."""
    return estimates.find_frequent_hosts(
        read_table(spark, sf_dir, "classified_stories")
    )


def sampled_sentiment_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each month's optimistic share by classifying only a random sample."""
    stories = get_eligible_stories(read_table(spark, sf_dir, "raw_stories"))
    return estimates.estimate_sentiment_share(
        stories, load_sentiment_labels(spark, sf_dir)
    )


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a deterministic, stratified sample of labelled articles for manual review."""
    return estimates.review_sample(read_table(spark, sf_dir, "classified_stories"))


REVIEW_SAMPLE_SQL = f"""
    SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
    FROM (
        SELECT id, sentiment_label,
               CASE WHEN sentiment_score < 0.6 THEN 'low' WHEN sentiment_score >= 0.8 THEN 'high'
                    ELSE 'middle' END AS certainty,
               sentiment_score, url
        FROM classified_stories WHERE {sql.HAS_POLAR_SENTIMENT}
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY sentiment_score DESC, sentiment_label, url
        ) = 1
    ) WINDOW stratum AS (PARTITION BY sentiment_label, certainty)
    QUALIFY row_number() OVER (stratum ORDER BY sha256(id::VARCHAR)) <= 25
"""


def distill_sentiment_model(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train and save a fast text classifier on the teacher model's labels, then score all rows."""
    classified = read_table(spark, sf_dir, "classified_stories")
    model_folder = model_folder or new_folder(spark, "sentiment-model")
    return sentiment.distill(classified, model_folder).predictions


def predict_upvotes(
    spark: SparkSession, sf_dir: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train a model on articles before `train_before` and predict upvotes for newer ones."""
    classified = read_table(spark, sf_dir, "classified_stories")
    return upvotes.predict_upvotes(classified, train_before).predictions


def discover_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group articles into subjects learned from their text, to find further candidate labels."""
    return topics.discover_topics(
        read_table(spark, sf_dir, "classified_stories")
    ).assignments
