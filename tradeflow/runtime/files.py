"""File system operations that Spark's readers and writers do not provide.

All operations use the session's Hadoop file system, so they support any path that Spark can read
and use the same credentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder or a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is or contains a non-empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() > 0


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def signature(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when ``path``, or any data file under it, is rewritten.

    Spark lists folders recursively without reading file contents.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{path}:{status.getLen()}:{status.getModificationTime()}"
    listing_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    ((digest,),) = listing_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()
    return f"{path}:{digest}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(_write_temp_file(fs, hadoop_path, content), hadoop_path):
        raise OSError(f"could not create {path}")


def replace(spark: SparkSession, path: str, content: bytes) -> None:
    """Like :func:`create`, but overwrite any existing file. Intended for this library's metadata."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs_package = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    rename_options[0] = fs_package.Options.Rename.OVERWRITE
    file_context = fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        _write_temp_file(fs, hadoop_path, content), hadoop_path, rename_options
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and any missing parents, and return its qualified path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/tradeflow-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder in ``parent`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _write_temp_file(
    fs: JavaObject, target_path: JavaObject, content: bytes
) -> JavaObject:
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return temp_path


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
