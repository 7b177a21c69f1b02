"""Jobs that build the classified table and update it incrementally.

The table is keyed by `id`, which is not unique. Its `run_id` column identifies the run that last
inserted or updated each row, and every job here returns its run id. Jobs that run a model accept
`tasks` to set the inference parallelism; stories are repartitioned only after all filters.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from moodwire.operators.classify import classify, label_to_sentiment
from moodwire.operators.endpoint import classify_remotely, remote_scores
from moodwire.operators.engagement import compute_sentiment_distribution
from moodwire.operators.items import get_latest_items
from moodwire.operators.scorers import (
    DEFAULT_SENTIMENT_LABELS,
    Label,
    Scorer,
    cue_word_scorer,
)
from moodwire.operators.skew import (
    lookup,
    semi_join_by_keys,
    repartition_evenly,
    anti_join_by_keys,
)
from moodwire.operators.stories import get_eligible_stories
from moodwire.plans.text_archive import RAW, with_text_metadata
from moodwire.schemas import ERROR
from moodwire.sources import jsonl
from moodwire.sources.targets import Target
from moodwire.sources.transports import ModelEndpoint
from moodwire.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Summary of a batch run; `distribution` has at most one row for each of the four labels."""

    run_id: str
    eligible: int
    classified: int
    distribution: list[Row]


def replace_table(classified: DataFrame, table: Target) -> str:
    """Overwrite the classified table with already labelled stories."""
    run_id = _new_run_id()
    table.replace(classified.withColumn("run_id", F.lit(run_id)))
    return run_id


def classify_folder(
    spark: SparkSession,
    input_folder: str,
    endpoint: ModelEndpoint,
    table: Target,
    labels: Sequence[Label] = DEFAULT_SENTIMENT_LABELS,
) -> BatchReport:
    """Classify all eligible stories in the raw folder via the endpoint and overwrite the table.

    With a live endpoint, the folder is read once. The report is computed from the written table.
    """
    if not input_folder or endpoint is None:
        raise ValueError("an input folder and a model endpoint are required")
    observation = Observation()
    stories = get_eligible_stories(jsonl.read_stories(spark, input_folder))
    observed_stories = stories.observe(observation, F.count("*").alias("eligible"))
    run_id = replace_table(classify_remotely(observed_stories, endpoint, labels), table)

    distribution = sorted(compute_sentiment_distribution(table.read()).collect())
    classified_count = sum(row.article_count for row in distribution)
    report = BatchReport(
        run_id, observation.get.get("eligible", 0), classified_count, distribution
    )
    log.info("classified %d of %d eligible stories", report.classified, report.eligible)
    for row in distribution:
        log.info("%s: %d articles, mean confidence %s, mean upvotes %s", *row)
    return report


def classify_stories(
    raw_stories: DataFrame,
    labels: Sequence[Label],
    table: Target,
    scorer: Scorer = cue_word_scorer,
    tasks: int | None = None,
) -> str:
    """Classify eligible stories within the Spark job and write them without the `text` column.

    The text remains in the raw folder, and dropping it makes the table many times smaller.
    """
    labelled = classify(
        repartition_evenly(get_eligible_stories(raw_stories), tasks), labels, scorer
    )
    return replace_table(labelled.drop("text"), table)


def classify_new_stories(
    raw_stories: DataFrame,
    labels: Sequence[Label],
    table: Target,
    scorer: Scorer = cue_word_scorer,
    tasks: int | None = None,
) -> str:
    """Classify eligible stories whose id is not in the table and insert them in a single write."""
    stories = get_eligible_stories(raw_stories)
    if not table.exists():
        return replace_table(
            classify(repartition_evenly(stories, tasks), labels, scorer), table
        )
    run_id, existing = _new_run_id(), table.read()
    new_stories = repartition_evenly(
        anti_join_by_keys(stories, existing, ["id"]), tasks
    )
    labelled = classify(new_stories, labels, scorer).withColumn("run_id", F.lit(run_id))
    # If the table's text has been offloaded, it stores text metadata instead.
    table.upsert(with_text_metadata(labelled, F.lit(RAW)).select(*existing.columns))
    return run_id


def retry_failures(
    table: Target,
    endpoint: ModelEndpoint,
    labels: Sequence[Label] = DEFAULT_SENTIMENT_LABELS,
) -> str:
    """Retry the rows labelled `error` against the endpoint and relabel those that succeed."""
    run_id, existing = _new_run_id(), table.read()
    if "text" not in existing.columns:
        raise ValueError("the table has no text to ask about; restore its texts first")
    is_error = F.col("sentiment_label") == ERROR
    failed_rows = existing.filter(is_error)
    is_ok = F.col("outcome") == "ok"
    retried_rows = remote_scores(failed_rows, endpoint, labels).withColumns(
        {
            "sentiment_label": F.when(
                is_ok, label_to_sentiment(F.col("top_label"))
            ).otherwise(ERROR),
            "sentiment_score": F.coalesce("top_score", "sentiment_score"),
            "run_id": F.lit(run_id),
        }
    )
    # An upsert replaces all rows for an id, so non-error rows sharing a retried id are rewritten.
    id_flags = existing.groupBy("id").agg(
        (F.bool_or(is_error) & F.bool_or(~is_error)).alias("both")
    )
    preserved_rows = semi_join_by_keys(
        existing.filter(~is_error), id_flags.filter("both").select("id")
    )
    table.upsert(preserved_rows.unionByName(retried_rows.select(*existing.columns)))
    return run_id


def refresh_engagement(table: Target, api_items: DataFrame) -> str:
    """Update vote and comment counts from the latest API response, ignoring null values."""
    run_id, existing = _new_run_id(), table.read()
    latest = get_latest_items(api_items).select(
        "id",
        F.col("score").alias("new_score"),
        F.col("descendants").alias("new_descendants"),
    )
    score = F.coalesce("new_score", "score")
    descendants = F.coalesce("new_descendants", "descendants")
    has_changed = ~(
        score.eqNullSafe(F.col("score")) & descendants.eqNullSafe(F.col("descendants"))
    )
    # Detect stale ids from three narrow columns, so article text is rewritten only for those ids.
    stale_rows = lookup(existing, latest, ["id"], "inner").filter(has_changed)
    updates = materialize(
        stale_rows.select(*latest.columns).distinct(), "stale-stories"
    )
    refreshed = lookup(existing, updates, ["id"], "inner").withColumns(
        {
            "score": score,
            "descendants": descendants,
            "run_id": F.when(has_changed, run_id).otherwise(F.col("run_id")),
        }
    )
    table.upsert(refreshed.select(*existing.columns))
    return run_id


def _new_run_id() -> str:
    return uuid.uuid4().hex
