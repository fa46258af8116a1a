"""Ingestion jobs: write a spliced series, load deliveries and validate a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeflow.functions.years import in_series
from tradeflow.operators import deliveries, quality
from tradeflow.sources.published import Workspace
from tradeflow.sources.release import Release
from tradeflow.study import FOUR_EDITION_WINDOWS, EditionWindow


def write_spliced_series(
    release: Release,
    out: Workspace,
    windows: Sequence[EditionWindow] = FOUR_EDITION_WINDOWS,
) -> DataFrame:
    """Publish all flows in the edition windows as ``spliced_series`` and read the table back."""
    return out.publish("spliced_series", release["flows"].where(in_series(windows)))


def load_deliveries(lines: DataFrame, out: Workspace) -> DataFrame:
    """Parse delivered lines once into the ``deliveries`` table and return the accepted rows.

    The ``outcome=accepted`` partition holds the typed flows. ``outcome=rejected`` is the
    quarantine, with file, line number, raw text and reason. Both are published in one atomic step.
    """
    parsed = deliveries.to_storage_format(deliveries.parse_lines(lines))
    return deliveries.accepted_rows(
        out.publish("deliveries", parsed, partition_by=["outcome"])
    )


def validate_release(release: Release, out: Workspace) -> DataFrame:
    """Publish the flows that fail validation as ``flows_to_review``; return the totals per rule."""
    invalid_flows = quality.find_invalid_flows(
        release["flows"], release["taxa"], release["countries"]
    )
    return quality.summarize_violations(out.publish("flows_to_review", invalid_flows))
