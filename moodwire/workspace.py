"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are expensive or unsafe to recompute are written here and read back, so they survive
executor loss. Each process creates its own subdirectory and deletes only that subdirectory on
exit.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from moodwire.session import fallback_settings, is_local_mode
from moodwire.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result is materialized.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_process_folders: dict[str, str] = {}


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the process exits."""
    root = _shared_root(spark)
    if root not in _process_folders:
        _process_folders[root] = _create_process_folder(spark, root)
    return f"{_process_folders[root]}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back."""
    return _write_and_read_back(df, new_folder(df.sparkSession, name))


class ScratchTables:
    """Context manager for temporary tables that are deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own = files.ManagedFolders(spark)
        self._folder = self._own.make(new_folder(spark, "scratch"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._own.remove(lambda _: True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` and return a DataFrame that is valid until the `with` block exits."""
        with fallback_settings(self._spark, _FREE_SHUFFLE_FILES):
            return _write_and_read_back(df, f"{self._folder}/{name}-{uuid.uuid4().hex}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_process_folder(spark: SparkSession, root: str) -> str:
    folder = files.qualify_path(spark, f"{root}/moodwire-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
