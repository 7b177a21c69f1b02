"""Serving layer: build the two daily tables and publish them with keyed upserts."""

from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.dates import utc_date
from moodwire.operators import daily, listing
from moodwire.operators.engagement import sentiment_count_aggs
from moodwire.plans.classified import BatchReport, classify_folder
from moodwire.session import get_shuffle_partitions
from moodwire.sources import files
from moodwire.sources.targets import (
    CatalogTable,
    KeyedFolder,
    PartitionedFolder,
    Target,
)
from moodwire.sources.transports import ModelEndpoint


@dataclass(frozen=True)
class Warehouse:
    """The batch layer's three tables, stored as ORC tables in one catalog database.

    The database is created if it does not exist, at `location` or by default under Spark's
    warehouse directory. Tables written there by an earlier process are discovered by name, without
    a metastore.

    If `classified_folder` is set, the classified table is stored there instead, so that inserting
    or updating a few stories does not rewrite the whole table.
    """

    spark: SparkSession
    database: str = "default"
    location: str | None = None
    classified_folder: str | None = None

    def __post_init__(self) -> None:
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
        if self.location is None:
            self.spark.sql(create_sql, {"database": self.database})
            return
        location = files.qualify_path(self.spark, self.location)
        self.spark.sql(
            f"{create_sql} LOCATION :at", {"database": self.database, "at": location}
        )
        if (
            unquote(self.spark.catalog.getDatabase(self.database).locationUri)
            != location
        ):
            raise ValueError(
                f"the database {self.database} lies elsewhere; choose another name"
            )

    @cached_property
    def classified(self) -> CatalogTable | KeyedFolder:
        if self.classified_folder is not None:
            return KeyedFolder(self.spark, self.classified_folder, key=["id"])
        return CatalogTable(
            self.spark, f"{self.database}.classified_stories", key=["id"]
        )

    @cached_property
    def daily_stats(self) -> CatalogTable:
        return CatalogTable(self.spark, f"{self.database}.daily_stats")

    @cached_property
    def daily_articles(self) -> CatalogTable:
        return CatalogTable(
            self.spark, f"{self.database}.daily_articles", partition_by=["day"]
        )

    def overview(self) -> DataFrame:
        """Join per-day summaries of the three tables; undated stories have a null day."""
        classified_by_day = self.classified.read().groupBy(
            utc_date("date_published").alias("day")
        )
        volumes = classified_by_day.agg(
            F.count("*").alias("classified_rows"),
            F.sum(F.length("text")).alias("text_length"),
        )
        articles_by_day = self.daily_articles.read().groupBy("day")
        counts = articles_by_day.agg(
            F.count("*").alias("listed"), *sentiment_count_aggs()
        )
        joined = volumes.join(self.daily_stats.read(), "day", "left").join(
            counts, "day", "left"
        )
        return joined.fillna(0, counts.columns[1:])


def open_published_days(spark: SparkSession, folder: str) -> KeyedFolder:
    """Open the published daily stats in `folder`, keyed by day."""
    return KeyedFolder(spark, folder, ["day"])


def open_published_articles(spark: SparkSession, folder: str) -> PartitionedFolder:
    """Open the published article listing in `folder`, keyed by URL and partitioned by day."""
    return PartitionedFolder(spark, folder, ["url"], partition_by="day")


def build_daily_stats(
    classified: Target, table: CatalogTable, replace: bool = False
) -> DataFrame:
    """Create the daily stats table and return its rows, sorted by day descending."""
    table.create(daily.daily_stats(classified.read()), replace)
    return table.read().orderBy(F.desc("day"))


def build_daily_articles(
    classified: Target, table: CatalogTable, replace: bool = False
) -> DataFrame:
    """Create the table of dated articles and return its rows, sorted by day descending."""
    articles = listing.daily_articles(classified.read())
    table.create(repartition_by_day(articles), replace)
    return listing.sort_by_day_desc(table.read().select(*articles.columns))


def repartition_by_day(df: DataFrame) -> DataFrame:
    """Range-partition by day, salted with the source partition id.

    A low-volume day is written to one file, while a high-volume day is split across many.
    """
    salted = df.withColumn("_salt", F.spark_partition_id())
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return salted.repartitionByRange(num_partitions, "day", "_salt").drop("_salt")


def publish_daily_stats(daily_stats: DataFrame, published_days: Target) -> None:
    """Upsert full rows by day, leaving days absent from `daily_stats` unchanged."""
    published_days.upsert(daily.with_day_as_string(daily_stats))


def publish_articles(daily_articles: DataFrame, published_articles: Target) -> None:
    """Upsert the top-ranked article for each URL as a full row, leaving other URLs unchanged."""
    published_articles.upsert(
        listing.deduplicate_by_url(listing.build_listing_candidates(daily_articles))
    )


def refresh_serving_layer(
    warehouse: Warehouse, published_days: Target, published_articles: Target
) -> None:
    """Rebuild both daily tables from the classified table and publish them."""
    build_daily_stats(warehouse.classified, warehouse.daily_stats, replace=True)
    build_daily_articles(warehouse.classified, warehouse.daily_articles, replace=True)
    publish_daily_stats(warehouse.daily_stats.read(), published_days)
    publish_articles(warehouse.daily_articles.read(), published_articles)


def rebuild_batch_layer(
    input_folder: str,
    endpoint: ModelEndpoint,
    warehouse: Warehouse,
    published_days: Target,
    published_articles: Target,
) -> BatchReport:
    """Run every batch stage, from the raw folder to both published tables.

    Each stage overwrites or upserts its table, so an interrupted job can safely be rerun.
    """
    report = classify_folder(
        warehouse.spark, input_folder, endpoint, warehouse.classified
    )
    refresh_serving_layer(warehouse, published_days, published_articles)
    return report
