"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt generates unique file names and records them in a manifest table that Spark
commits. Readers only open files in the manifest, so orphan files from failed attempts are ignored.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from moodwire.sources import files

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str, listing: str) -> str:
    """Create a folder and return its qualified path. Raise if its manifest `listing` exists."""
    if files.exists(spark, f"{folder}/{listing}"):
        raise FileExistsError(f"{folder} has been written to before")
    file_system, fs_path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(fs_path)
    return files.qualify_path(spark, folder)


def make_file_name(file_index: int, extension: str) -> str:
    """Return a unique file name that sorts by partition id, then by `file_index`."""
    return f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.{extension}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def can_open(path: str) -> bool:
    """Return whether PyArrow can open the file; it supports fewer file systems than Spark."""
    try:
        open_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
