"""Scratch targets for a single job run, created under the shared checkpoint folder."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodwire.plans.classified import replace_table
from moodwire.plans.serving import Warehouse, open_published_articles
from moodwire.sources.dataset import read_table
from moodwire.sources.targets import KeyedFolder, PartitionedFolder
from moodwire.streaming.runs import StreamRun
from moodwire.workspace import new_folder


def table(spark: SparkSession, name: str, key_columns: Sequence[str]) -> KeyedFolder:
    """Return a keyed table that has not been written yet."""
    return KeyedFolder(spark, new_folder(spark, name), key_columns)


def warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Return the batch layer's catalog tables in a new database, by default at a new location."""
    location = location or new_folder(spark, "warehouse")
    return Warehouse(spark, f"moodwire_{uuid.uuid4().hex}", location)


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Return a streaming run with a fresh checkpoint; it stops after all available input."""
    return StreamRun(new_folder(spark, "progress"))


def published_days(spark: SparkSession, sf_dir: str) -> KeyedFolder:
    """Return a writable copy of the dataset's published daily metrics."""
    target = table(spark, "published-days", ["day"])
    target.replace(read_table(spark, sf_dir, "published_days"))
    return target


def published_articles(spark: SparkSession, sf_dir: str) -> PartitionedFolder:
    """Return a writable copy of the dataset's published articles table."""
    target = open_published_articles(spark, new_folder(spark, "published-articles"))
    target.replace(read_table(spark, sf_dir, "published_articles"))
    return target


def classified_stories(spark: SparkSession, sf_dir: str) -> KeyedFolder:
    """Return a writable copy of the dataset's classified table."""
    target = table(spark, "classified-stories", ["id"])
    replace_table(read_table(spark, sf_dir, "classified_stories"), target)
    return target


def prepare_raw_folder(spark: SparkSession, sf_dir: str) -> str:
    """Write the dataset's raw lines unchanged to a new JSON Lines folder and return its path."""
    folder = new_folder(spark, "raw-lines")
    read_table(spark, sf_dir, "story_lines").select("line").write.text(
        folder, lineSep="\n"
    )
    return folder
