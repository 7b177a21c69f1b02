"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.schemas import TABLES
from moodwire.session import get_shuffle_partitions


class CrashingTarget:
    """Target wrapper that raises after each write to simulate a crash before the next step."""

    def __init__(self, target):
        self.target = target
        self.exists = target.exists
        self.read = target.read

    def upsert(self, df, instead_of=None):
        self.target.upsert(df, instead_of)
        raise ConnectionError("crashed after writing")

    def replace(self, df):
        self.target.replace(df)
        raise ConnectionError("crashed after writing")


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table_name)
        return connection.sql(query).to_arrow_table()


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring order and tolerating floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [
        str(value) if value is not None else "\0"
        for value in values
        if type(value) is not float
    ]
    return non_float_values, [
        float(f"{value:.9g}") for value in values if type(value) is float
    ]
