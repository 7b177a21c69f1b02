"""Target tables for jobs: ORC catalog tables, and keyed or partitioned Parquet folders.

All assume a single writer. Each write goes to a new folder and is committed by a final marker
file, so an interrupted write leaves either the old rows or the new ones, and readers get snapshot
isolation. Other table formats can be used by implementing `Target`.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.operators.skew import lookup, anti_join_by_keys
from moodwire.session import fallback_settings, get_shuffle_partitions, get_task_slots
from moodwire.sources import files
from moodwire.workspace import ScratchTables

_METADATA_FILE = "_table.json"
_SUCCESS_MARKER = "_SUCCESS"
# Spark's partition name for null and empty string values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Target(Protocol):
    """A stored table that can be read, overwritten and upserted by key."""

    def exists(self) -> bool:
        """Return whether the table has been written."""

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `matching`."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        """Atomically insert `df`, replacing all existing rows with the same keys.

        Existing rows with keys in `instead_of` are also deleted. `df` may derive from `read()`.
        Nothing is stored if there are no rows to upsert or delete.
        """

    def remove_superseded(self) -> None:
        """Delete the folders written by this instance that the table no longer references.

        Call it once readers that started before the last write have finished.
        """


class _TableVersions:
    """Manages a table's `version=N` folders, each committed by the marker file `mark`."""

    def __init__(self, spark: SparkSession, path: str, mark: str) -> None:
        self.own = files.ManagedFolders(spark)
        self._spark = spark
        self._path = path
        self._mark = mark

    def begin(self) -> str:
        return self.own.make(self._folder(self._highest() + 1))

    def complete(self, version: str, content: str = "") -> None:
        files.write_text(self._spark, f"{version}/{self._mark}", content)

    def current(self) -> str | None:
        versions_desc = map(self._folder, range(self._highest(), 0, -1))
        committed = (
            v for v in versions_desc if files.exists(self._spark, f"{v}/{self._mark}")
        )
        return next(committed, None)

    def require(self) -> str:
        if version := self.current():
            return version
        raise FileNotFoundError(f"no table has been written to {self._path}")

    def description(self, version: str) -> dict:
        return json.loads(files.read_text(self._spark, f"{version}/{self._mark}"))

    def _folder(self, version_number: int) -> str:
        return f"{self._path}/version={version_number}"

    def _highest(self) -> int:
        return max(
            files.list_partition_numbers(self._spark, self._path, "version"), default=0
        )


class CatalogTable:
    """An ORC table registered in the session catalog for SQL access.

    The folders under the database location determine the current version, so the table survives
    the loss of the catalog: the next read registers it again. An upsert rewrites the whole table,
    so prefer `KeyedFolder` for frequent updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        database_name, _, table_name = name.rpartition(".")
        database = spark.catalog.getDatabase(
            database_name or spark.catalog.currentDatabase()
        )
        self.spark = spark
        self.name = f"{database.name}.{table_name}"
        self.key = list(key)
        self.partition_by = list(partition_by)
        # Avoid the default managed table location, which is deleted when that table is dropped.
        versions_path = f"{unquote(database.locationUri)}/{table_name}-versions"
        self._versions = _TableVersions(spark, versions_path, _METADATA_FILE)

    def exists(self) -> bool:
        return self._versions.current() is not None or self.spark.catalog.tableExists(
            self.name
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        version = self._versions.current()
        if version is not None and version != self._entered_version():
            self._enter(version)
        return _filter_matching_keys(self.spark.table(self.name), matching, self.key)

    def create(self, df: DataFrame, replace: bool = False) -> None:
        """Create the table from `df`. Raise if it already exists, unless `replace` is set."""
        if not replace and self.exists():
            raise FileExistsError(f"the table {self.name} already exists")
        version = self.stage(df)
        metadata = {"columns": df.dtypes, "partition_by": self.partition_by}
        self._versions.complete(version, json.dumps(metadata))
        self._enter(version)

    def stage(self, df: DataFrame) -> str:
        """Write an uncommitted version as the first step of a replace, and return its path."""
        version = self._versions.begin()
        df.write.orc(version, mode="append", partitionBy=self.partition_by or None)
        return version

    def replace(self, df: DataFrame) -> None:
        self.create(df, replace=True)

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        if not self.key or self.partition_by:
            raise ValueError(
                f"{self.name} needs a key and no partitions to take upserts"
            )
        if not self.exists():
            self.create(df)
            return
        with ScratchTables(self.spark) as scratch:
            df = scratch.store(df, "upserted-rows")
            keys = _changed_keys(df, instead_of, self.key)
            if not keys.isEmpty():
                self.replace(
                    anti_join_by_keys(self.read(), keys, self.key).unionByName(df)
                )

    def remove_superseded(self) -> None:
        current = self._versions.current()
        self._versions.own.remove(lambda folder: folder != current)

    def _entered_version(self) -> str | None:
        catalog = self.spark.catalog
        return (
            catalog.getTable(self.name).description
            if catalog.tableExists(self.name)
            else None
        )

    def _enter(self, version: str) -> None:
        """Register `version` under a staging name, then rename it so it never appears empty."""
        metadata = self._versions.description(version)
        columns_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in metadata["columns"]
        )
        partition_by = ", ".join(metadata["partition_by"])
        params = {
            "name": self.name,
            "draft": f"{self.name}_{uuid.uuid4().hex}",
            "version": version,
        }
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:draft) ({columns_ddl}) USING orc "
            + (f"PARTITIONED BY ({partition_by}) " if partition_by else "")
            + "COMMENT :version LOCATION :version",
            params,
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(params["draft"])
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", params)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:name)", params
        )


class KeyedFolder:
    """A merge-on-read Parquet table whose upsert cost scales with changed rows, not table size.

    `version=V/change=0` holds the base snapshot and each later `change=N` the rows of one upsert.
    After `max_changes` upserts, the table is compacted into a new snapshot. Reads merge the changes
    by key, so prefer `PartitionedFolder` for tables queried by day.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 32
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.max_changes = max_changes
        self._versions = _TableVersions(spark, self.path, f"change=0/{_SUCCESS_MARKER}")
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return self._versions.current() is not None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        version = self._versions.require()
        columns = self._schema(version).names
        base_df = _filter_matching_keys(
            self._scan(version, [0]).select(*columns), matching, self.key
        )
        change_ids = self._complete_changes(version)
        if not change_ids:
            return base_df
        changes_df = latest_df = _filter_matching_keys(
            self._scan(version, change_ids), matching, self.key
        )
        if len(change_ids) > 1:
            max_change_df = changes_df.groupBy(*self.key).agg(
                F.max("change").alias("change")
            )
            latest_df = lookup(
                changes_df, max_change_df, [*self.key, "change"], "left_semi"
            )
        upserts_df = latest_df.filter(F.col("_removed").isNull()).select(*columns)
        return anti_join_by_keys(base_df, changes_df, self.key).unionByName(upserts_df)

    def replace(self, df: DataFrame) -> None:
        version = self._versions.begin()
        self._write(df, f"{version}/change=0", complete=True)
        self._schemas = {version: df.schema}

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        version = self._versions.current()
        if version is None:
            self.replace(df)
            return
        _require_columns(self.path, self._schema(version), df)
        if instead_of is not None:
            tombstones = instead_of.select(*self.key).withColumn(
                "_removed", F.lit(True)
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        change_id = files.list_partition_numbers(self.spark, version, "change")[-1] + 1
        change_path = self._versions.own.make(f"{version}/change={change_id}")
        # The input may be expensive to compute, so write it before checking whether it is empty.
        self._write(df, change_path, complete=False)
        if self._scan(version, [change_id]).isEmpty():
            self._versions.own.remove(lambda folder: folder == change_path)
            return
        files.write_text(self.spark, f"{change_path}/{_SUCCESS_MARKER}", "")
        if len(self._complete_changes(version)) >= self.max_changes:
            self.replace(self.read())

    def remove_superseded(self) -> None:
        current = self._versions.current()
        self._versions.own.remove(
            lambda folder: not f"{folder}/".startswith(f"{current}/")
        )

    def _complete_changes(self, version: str) -> list[int]:
        change_ids = files.list_partition_numbers(self.spark, version, "change")[1:]
        return [
            n
            for n in change_ids
            if files.exists(self.spark, f"{version}/change={n}/{_SUCCESS_MARKER}")
        ]

    def _schema(self, version: str) -> StructType:
        if version not in self._schemas:
            self._schemas = {
                version: self.spark.read.parquet(f"{version}/change=0").schema
            }
        return self._schemas[version]

    def _scan(self, version: str, change_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self._schema(version))).add("_removed", "boolean")
        reader = self.spark.read.schema(schema.add("change", "integer")).option(
            "basePath", version
        )
        return reader.parquet(
            *(f"{version}/change={change_id}" for change_id in change_ids)
        )

    @staticmethod
    def _write(df: DataFrame, path: str, complete: bool) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", complete
        )
        writer.parquet(path, mode="append")


class PartitionedFolder:
    """A Parquet table partitioned by a low-cardinality column, such as day, and sorted by key.

    A write stores only the affected partitions, plus a manifest mapping each partition to its
    current version. Reads are plain scans that support partition pruning. Unless the partition
    column is part of the key, an upsert scans the key columns to find the partitions that currently
    hold its keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], partition_by: str
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.partition_by = partition_by
        self._versions = _TableVersions(spark, self.path, _METADATA_FILE)

    def exists(self) -> bool:
        return self._versions.current() is not None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        schema, partitions = self._layout()
        return _filter_matching_keys(self._scan(schema, partitions), matching, self.key)

    def replace(self, df: DataFrame) -> None:
        # Materialize first, because range partitioning evaluates its input twice.
        with ScratchTables(self.spark) as scratch:
            self._write(scratch.store(df, "new-rows"), {})

    def upsert(self, df: DataFrame, instead_of: DataFrame | None = None) -> None:
        if not self.exists():
            self.replace(df)
            return
        schema, partitions = self._layout()
        _require_columns(self.path, schema, df)
        with ScratchTables(self.spark) as scratch:
            df = scratch.store(df, "upserted-rows")
            replaced_df = keys = _changed_keys(df, instead_of, self.key)
            if self.partition_by not in self.key:
                replaced_df = _filter_matching_keys(
                    self._scan(schema, partitions), keys, self.key
                )
            value = F.coalesce(F.col(self.partition_by).cast("string"), F.lit(""))
            partition_values = (
                df.select(value).union(replaced_df.select(value)).distinct()
            )
            if affected := {row[0] for row in partition_values.collect()}:
                existing_df = self._scan(
                    schema, _select_partitions(partitions, affected)
                )
                merged_df = anti_join_by_keys(existing_df, keys, self.key).unionByName(
                    df
                )
                self._write(
                    merged_df,
                    _select_partitions(partitions, partitions.keys() - affected),
                )

    def remove_superseded(self) -> None:
        referenced = {
            f"{self.path}/{folder.split('/')[0]}"
            for folder in self._layout()[1].values()
        }
        referenced.add(self._versions.current())
        self._versions.own.remove(lambda folder: folder not in referenced)

    def _layout(self) -> tuple[StructType, dict[str, str]]:
        """Return the schema and a map from partition value (a string, empty for null) to folder."""
        metadata = self._versions.description(self._versions.require())
        return StructType.fromJson(metadata["schema"]), metadata["partitions"]

    def _scan(self, schema: StructType, partitions: Mapping[str, str]) -> DataFrame:
        def read_partitions(values: Collection[str]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType(list(schema)).add("_was_empty", "boolean")
            )
            paths = (f"{self.path}/{partitions[value]}" for value in sorted(values))
            parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
            with fallback_settings(
                self.spark, {parallelism_key: str(get_task_slots(self.spark))}
            ):
                return reader.option("basePath", self.path).parquet(*paths)

        df = read_partitions(partitions.keys() - {""}).select(*schema.names)
        if "" not in partitions:
            return df
        value = F.when(F.col("_was_empty"), "").cast(schema[self.partition_by].dataType)
        default_partition_df = read_partitions([""]).withColumn(
            self.partition_by, value
        )
        return df.unionByName(default_partition_df.select(*schema.names))

    def _write(self, df: DataFrame, unchanged_partitions: Mapping[str, str]) -> None:
        """Write a version. Range partitioning gives small partitions one file, large ones many."""
        sort_cols = [self.partition_by, *self.key]
        version = self._versions.begin()
        ranged_df = df.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_cols
        )
        flagged_df = ranged_df.withColumn(
            "_was_empty", F.col(self.partition_by).cast("string") == ""
        )
        flagged_df.sortWithinPartitions(*sort_cols).write.parquet(
            version, "append", self.partition_by
        )
        partitions = dict(unchanged_partitions)
        for name in files.list_child_names(self.spark, version):
            if value := unquote(name.partition("=")[2]):
                folder = f"{version.removeprefix(self.path + '/')}/{name}"
                partitions["" if value == _HIVE_DEFAULT_PARTITION else value] = folder
        metadata = {"schema": df.schema.jsonValue(), "partitions": partitions}
        self._versions.complete(version, json.dumps(metadata))


def _filter_matching_keys(
    df: DataFrame, matching: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    if matching is None:
        return df
    return lookup(df, matching.select(*key).distinct(), key, "left_semi")


def _changed_keys(
    df: DataFrame, instead_of: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    key_dfs = (
        source_df.select(*key)
        for source_df in (df, instead_of)
        if source_df is not None
    )
    return reduce(DataFrame.union, key_dfs)


def _require_columns(path: str, schema: StructType, df: DataFrame) -> None:
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if dict(df.dtypes) != expected_dtypes:
        raise ValueError(
            f"{path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
        )


def _select_partitions(
    partitions: Mapping[str, str], values: Collection[str]
) -> dict[str, str]:
    return {value: folder for value, folder in partitions.items() if value in values}
