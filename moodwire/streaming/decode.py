"""Decode the raw message stream into typed events and rejected or skipped messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.messages import EVENT, REJECTED, decode
from moodwire.schemas import ARTICLE_MESSAGES
from moodwire.streaming.runs import StreamRun

_DECODED_SCHEMA = (
    f"{ARTICLE_MESSAGES}, day string, upvotes bigint, comments bigint, status string"
)


def start_decoding(
    messages: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Decode each message and append it to the event, rejected or skipped output.

    The three outputs are `status` partitions of `output_path`, so they are committed together.
    Only rejected messages retain their payload.
    """
    payload = F.when(F.col("status") == REJECTED, F.col("payload"))
    return run.append_to(
        decode(messages).withColumn("payload", payload), output_path, ["status"]
    )


def read_decoded(
    spark: SparkSession, path: str, status: str | None = None
) -> DataFrame:
    """Read the output of `start_decoding`, optionally filtered by `status`."""
    decoded = spark.read.schema(_DECODED_SCHEMA).parquet(path)
    return decoded if status is None else decoded.filter(F.col("status") == status)


def stream_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream the events written by `start_decoding` as each batch is committed."""
    return (
        spark.readStream.schema(_DECODED_SCHEMA)
        .parquet(path)
        .filter(F.col("status") == EVENT)
    )
