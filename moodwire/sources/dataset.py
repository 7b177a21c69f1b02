"""Read and write datasets stored as one `<table>.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.schemas import TABLES
from moodwire.sources import files


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def append_to_table(df: DataFrame, folder: str, name: str) -> None:
    """Append rows to a table stored as a folder, writing only its declared columns."""
    columns = StructType.fromDDL(TABLES[name]).fieldNames()
    df.select(*columns).write.parquet(f"{folder}/{name}.parquet", mode="append")


def register_table(
    spark: SparkSession, folder: str, name: str, catalog_name: str
) -> None:
    """Register an external table in the catalog without copying its data."""
    path = files.qualify_path(spark, f"{folder}/{name}.parquet")
    spark.catalog.createTable(
        catalog_name, path, "parquet", StructType.fromDDL(TABLES[name])
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream, including files added later."""
    # The streaming file source requires a folder, so use a glob, which can also match a file.
    return spark.readStream.schema(TABLES[name]).parquet(f"{folder}/{{{name}.parquet}}")
