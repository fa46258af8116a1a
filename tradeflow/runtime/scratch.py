"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradeflow.runtime import files

log = logging.getLogger(__name__)

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the scope or application ends."""
    return (
        f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data that this thread created inside the context."""
    with files.temporary_folder(spark, get_application_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    The result survives executor loss and has its lineage truncated. Unlike a checkpoint, it also
    gives Spark accurate size statistics for planning downstream joins.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_application_folder(spark: SparkSession) -> str:
    """Get or create the application's scratch folder, which is deleted when it exits."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not is_local:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    root = root or tempfile.gettempdir()
    cache_key = (sc.applicationId, root)
    if cache_key not in _application_folders:
        if not is_local and files.qualify_path(spark, root).startswith("file:"):
            log.warning(
                "the checkpoint folder %s must be mounted on every machine", root
            )
        _application_folders[cache_key] = files.make_temporary_folder(spark, root)
    return _application_folders[cache_key]
