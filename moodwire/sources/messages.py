"""Sources of new-article messages, all using the `schemas.ARTICLE_MESSAGES` schema."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.schemas import ARTICLE_MESSAGES
from moodwire.sources import files


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    since: datetime | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a topic. Without a checkpoint, start at `since` or else the latest offset.

    Requires Spark's Kafka connector on the classpath; `options` are passed through to it.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    if since is not None:
        defaults["startingTimestamp"] = str(int(since.timestamp() * 1000))
        defaults["startingOffsetsByTimestampStrategy"] = "latest"
    records = spark.readStream.load(format="kafka", **{**defaults, **options})
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


class MessageFolder:
    """A folder of Parquet files that acts as a topic when no broker is available."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def append(self, messages: DataFrame) -> None:
        """Write messages to a new subfolder, isolated from partial output of interrupted writes."""
        messages.write.parquet(f"{self.path}/run-{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return the messages written so far."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], ARTICLE_MESSAGES).limit(0)
        return self.spark.read.schema(ARTICLE_MESSAGES).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read the folder's messages as a stream."""
        reader = self.spark.readStream.schema(ARTICLE_MESSAGES)
        return reader.parquet(self.path, recursiveFileLookup=True)
