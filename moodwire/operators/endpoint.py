"""Text classification through a remote model endpoint, and endpoint health metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once, let
from moodwire.functions.dates import utc_date
from moodwire.functions.strict_json import as_number, as_string, parse_object
from moodwire.functions.text import is_blank
from moodwire.operators.classify import with_sentiment
from moodwire.operators.scorers import DEFAULT_SENTIMENT_LABELS, Label
from moodwire.sources.transports import ModelEndpoint


def parse_top_prediction(body: Column) -> Column:
    """Parse the highest-scoring (`label`, `score`) from a JSON response, taking the first on a tie.

    Returns null unless `scores` is all numeric and `labels` has a string at that position.
    """

    def select_top_prediction(labels: Column, scores: Column) -> Column:
        max_score = F.array_max(scores)
        label = as_string(
            F.try_element_at(labels, F.array_position(scores, max_score).cast("int"))
        )
        is_valid = F.forall(scores, Column.isNotNull) & label.isNotNull()
        return F.when(
            is_valid, F.struct(label.alias("label"), max_score.alias("score"))
        )

    return let(
        parse_object(body, "labels array<variant>, scores array<variant>"),
        lambda response: let(
            F.transform(response["scores"], as_number),
            lambda scores: select_top_prediction(response["labels"], scores),
        ),
    )


def remote_scores(
    stories: DataFrame,
    endpoint: ModelEndpoint,
    labels: Sequence[Label] = DEFAULT_SENTIMENT_LABELS,
) -> DataFrame:
    """Score each row's `text` with the endpoint, adding `status`, `outcome` and the top prediction.

    `outcome` is `ok`, `no_answer`, `http_error` or `bad_body`; `top_label` and `top_score` are null
    unless it is `ok`. Blank text is not sent. Every action repeats the calls, so persist the result.
    """
    candidate_labels = F.lit([label.text for label in labels]).alias("candidate_labels")
    request = F.when(
        ~is_blank(F.col("text")), F.to_json(F.struct("text", candidate_labels))
    )
    is_success = _is_success(F.col("status"))
    outcome = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(~is_success, "http_error")
        .when(F.col("top").isNull(), "bad_body")
        .otherwise("ok")
    )
    return (
        endpoint(stories.withColumn("request", request))
        .withColumn(
            "top",
            evaluate_once(parse_top_prediction(F.when(is_success, F.col("body")))),
        )
        .select(
            *stories.columns,
            "status",
            outcome.alias("outcome"),
            F.col("top.label").alias("top_label"),
            F.col("top.score").alias("top_score"),
        )
    )


def classify_remotely(
    stories: DataFrame,
    endpoint: ModelEndpoint,
    labels: Sequence[Label] = DEFAULT_SENTIMENT_LABELS,
) -> DataFrame:
    """Add `sentiment_label` and `sentiment_score`, labelling rows whose call failed as `error`."""
    return with_sentiment(
        remote_scores(stories, endpoint, labels).drop("status", "outcome")
    )


def compute_endpoint_health(model_replies: DataFrame) -> DataFrame:
    """Compute daily call, failure and repeat-call counts and exact latency percentiles."""
    replies = model_replies.withColumn("day", utc_date("requested_at"))
    daily_story_stats = replies.groupBy("story_id", "day").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(~_is_success(F.col("status"))).alias("http_errors"),
        F.min("reply_id").alias("first_reply"),
    )
    has_first_call = F.col("first_reply") == F.min("first_reply").over(
        Window.partitionBy("story_id")
    )
    daily_stats = (
        daily_story_stats.withColumn(
            "repeat_calls", F.col("calls") - has_first_call.cast("int")
        )
        .groupBy("day")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("stories"),
            F.sum("timeouts").alias("timeouts"),
            F.sum("http_errors").alias("http_errors"),
            F.sum("repeat_calls").alias("repeat_calls"),
        )
    )
    return daily_stats.join(_compute_latency_percentiles(replies), "day", "left")


def _compute_latency_percentiles(replies: DataFrame) -> DataFrame:
    """Compute daily p50 and p95 latency from a histogram bounded in size by the request timeout."""
    histogram = (
        replies.filter(F.col("latency_ms").isNotNull())
        .groupBy("day", "latency_ms")
        .count()
    )
    day_window = Window.partitionBy("day")
    cumulative_counts = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(day_window.orderBy("latency_ms")),
            "total": F.sum("count").over(day_window),
        }
    )

    def percentile_agg(percent: int) -> Column:
        meets_percentile = F.col("at_or_below") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_percentile, F.col("latency_ms")))

    return cumulative_counts.groupBy("day").agg(
        percentile_agg(50).alias("median_ms"), percentile_agg(95).alias("p95_ms")
    )


def _is_success(status: Column) -> Column:
    return status.between(200, 299)
