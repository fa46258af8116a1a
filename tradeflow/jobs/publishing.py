"""Concurrent publishing of a job's independent output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tradeflow.sources.published import PARQUET, Workspace

_MAX_CONCURRENT_WRITES = 8


def publish_concurrently(
    out: Workspace,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    file_format: str = PARQUET,
) -> dict[str, DataFrame]:
    """Publish tables concurrently and return the reloaded DataFrames, keyed by name.

    Each write ends in a few small stages that would underutilize the cluster if run sequentially.
    A table may be passed as a callable, so that it is also built in its worker thread.
    """

    def publish(name: str) -> DataFrame:
        table = tables[name]
        return out.publish(
            name, table if isinstance(table, DataFrame) else table(), file_format
        )

    # Each call gets its own copy of the caller's job group and scheduler pool.
    inherit_properties = inheritable_thread_target(out.spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inherit_properties(publish), name) for name in tables
        }
    return {name: future.result() for name, future in futures.items()}
