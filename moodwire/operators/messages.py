"""Decode new-article messages, whose JSON payload contains `day`, `upvotes` and `comments`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.columns import evaluate_once, let
from moodwire.functions.dates import parse_day, utc_date
from moodwire.functions.strict_json import as_string, as_integer, parse_object
from moodwire.operators.daily import METRICS

EVENT = "event"
SKIPPED = "skipped"
REJECTED = "rejected"
# Deduplication key that identifies a message across redeliveries.
MESSAGE_KEY = ["partition_no", "msg_offset"]

# Fast path for the format producers use for nearly every message. Substring extraction is several
# times cheaper than JSON parsing, which is the fallback for all other payloads.
_COUNT_PATTERN = "(?:0|[1-9][0-9]{0,17})"
_STANDARD_PAYLOAD_PATTERN = rf'\A\{{"day": ?"[-0-9]+", ?"upvotes": ?{_COUNT_PATTERN}, ?"comments": ?{_COUNT_PATTERN}\}}\z'


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's `status` and, for an event, its `day`, `upvotes` and `comments`.

    Missing metrics default to 0, numbers are truncated toward zero and digit strings are parsed.
    A message without a day is `skipped`. It is `rejected` if it is not a valid UTF-8 JSON object,
    or has any other metric value or a non-string day. Supports batch and streaming DataFrames.
    """
    content = {name: F.col("content")[name] for name in ("day", *METRICS)}
    day, upvotes, comments = content.values()
    is_malformed = day.isNull() | upvotes.isNull() | comments.isNull()
    status = F.when(is_malformed, REJECTED).when(day == "", SKIPPED).otherwise(EVENT)
    event_columns = {
        name: F.when(status == EVENT, value) for name, value in content.items()
    }
    return (
        _with_content(messages)
        .withColumns({**event_columns, "status": status})
        .drop("content")
    )


def events(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep only valid article events."""
    return decode(messages).filter(F.col("status") == EVENT)


def compute_message_lateness(messages: DataFrame) -> DataFrame:
    """Count deduplicated messages by the number of days between event date and arrival."""
    dated_messages = (
        _with_content(messages)
        .select(
            *MESSAGE_KEY, "arrived_at", parse_day(F.col("content.day")).alias("day")
        )
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    counts = dated_messages.groupBy(
        F.datediff(utc_date("arrived_at"), "day").alias("days_late")
    ).agg(
        F.count("*").alias("messages"), F.count_distinct("day").alias("days_affected")
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay in days.
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("messages")
    return counts.withColumn(
        "cumulative_share", total.over(running_window) / total.over(full_window)
    )


def _with_content(messages: DataFrame) -> DataFrame:
    """Parse the payload into a `content` struct; invalid values are null, a missing day is ""."""
    payload = F.col("payload").cast("string")

    def extract_between(start: str, end: str, end_occurrence: int) -> Column:
        return F.substring_index(
            F.substring_index(payload, end, end_occurrence), start, -1
        )

    upvotes = extract_between(":", ",", 2).cast("bigint")
    comments = extract_between(":", "}", 1).cast("bigint")
    fast_path = F.when(
        payload.rlike(_STANDARD_PAYLOAD_PATTERN),
        _content(extract_between('"', '"', 4), upvotes, comments),
    )
    parsed = parse_object(payload, "day variant, upvotes variant, comments variant")
    content = fast_path.when(
        F.is_valid_utf8(payload), let(parsed, _content_from_fields)
    )
    return messages.withColumn("content", evaluate_once(content))


def _content_from_fields(fields: Column) -> Column:
    is_day_missing = fields["day"].isNull() | F.is_variant_null(fields["day"])
    day = F.when(is_day_missing, "").otherwise(as_string(fields["day"]))
    raw_metrics = (fields[name] for name in METRICS)
    metrics = (
        F.when(value.isNull(), 0).otherwise(as_integer(value)) for value in raw_metrics
    )
    return F.when(fields.isNotNull(), _content(day, *metrics))


def _content(day: Column, upvotes: Column, comments: Column) -> Column:
    return F.struct(
        day.alias("day"), upvotes.alias("upvotes"), comments.alias("comments")
    )
