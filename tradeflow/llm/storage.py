"""Streaming binary I/O for Spark tasks on any shared filesystem that PyArrow supports."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tradeflow.runtime import files

_BUFFER_BYTES = 1024 * 1024
_QUALIFIED_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {"s3a": "s3"}


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. It must be new or empty."""
    if files.list_child_names(spark, str(folder)):
        raise FileExistsError(f"{folder} is not empty")
    return files.make_folder(spark, str(folder))


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task that is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, replacing any earlier attempt's file."""
    filesystem, parent = _resolve_filesystem(folder)
    temp_path = posixpath.join(parent, f".{uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, posixpath.join(parent, name))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = _QUALIFIED_PATH.fullmatch(path).groups("")
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}://{authority}{quote(fs_path)}"
    )
