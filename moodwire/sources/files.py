"""Helpers for folders and small files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate in the JVM, since a Py4J call per entry is slow for large folders.
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} has been written by someone else")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_partition_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numbers of a folder's `prefix=N` partitions in ascending order."""
    matches = (
        re.fullmatch(rf"{prefix}=(\d+)", name)
        for name in list_child_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


class ManagedFolders:
    """Creates and tracks folders, restricting deletion to the ones it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def make(self, folder: str) -> str:
        """Create a folder and return its path, failing if it already exists."""
        fs, hadoop_path = get_fs_and_path(self._spark, folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{folder} has been written by someone else")
        fs.mkdirs(hadoop_path)
        self._made.append(folder)
        return folder

    def remove(self, is_unused: Callable[[str], bool]) -> None:
        """Recursively delete the tracked folders for which `is_unused` returns true."""
        for folder in list(filter(is_unused, self._made)):
            fs, hadoop_path = get_fs_and_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
