"""Event producer for the speed layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.items import build_article_events
from moodwire.operators.skew import anti_join_by_keys
from moodwire.sources.messages import MessageFolder


def publish_new_article_events(api_items: DataFrame, topic: MessageFolder) -> None:
    """Publish one message for each linked story that is not already in the topic.

    The story id is used as the message offset, so the topic itself tracks what has been published.
    """
    messages = build_article_events(api_items).select(
        F.col("id").alias("msg_offset"),
        F.lit(0).alias("partition_no"),
        F.col("emitted_at").alias("arrived_at"),
        F.col("payload").cast("binary"),
    )
    topic.append(anti_join_by_keys(messages, topic.read(), ["msg_offset"]))


def read_article_events(topic: MessageFolder) -> DataFrame:
    """Read the published events and parse their JSON payloads into columns."""
    payload = F.col("payload").cast("string")
    event = F.from_json(payload, "day string, upvotes bigint, comments bigint")
    return (
        topic.read()
        .withColumn("event", event)
        .select(
            F.col("msg_offset").alias("id"),
            F.col("arrived_at").alias("emitted_at"),
            "event.*",
            payload,
        )
    )
