"""Named query discovery for the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans import (
    flow_drilldowns,
    landings_drilldowns,
    releases,
    species,
    split,
    streams,
    trade,
)

_QUERY_MODULES = (
    releases,
    trade,
    split,
    species,
    streams,
    flow_drilldowns,
    landings_drilldowns,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
