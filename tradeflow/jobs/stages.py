"""The four pipeline stages from a release to the species table, with CSV intermediate outputs."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeflow import schemas
from tradeflow.jobs.publishing import publish_concurrently
from tradeflow.operators import shares
from tradeflow.operators.cohorts import sharks_and_rays
from tradeflow.operators.extract import extract_flows
from tradeflow.operators.species_split import SpeciesSplit
from tradeflow.operators.taxonomy import normalize_taxonomy
from tradeflow.reports import species
from tradeflow.sources.published import CSV, Workspace
from tradeflow.sources.release import Release
from tradeflow.study import (
    DEFAULT_SPLIT,
    EDITION_WINDOWS,
    EXPORT_PERIOD,
    EditionWindow,
    Period,
    SplitSettings,
)

log = logging.getLogger(__name__)

SPLIT_ACCOUNTS = ("source_totals", "control_totals", "unallocated")


def write_extract(
    release: Release, out: Workspace, windows: Sequence[EditionWindow] = EDITION_WINDOWS
) -> DataFrame:
    """Stage 1: publish the shark and ray ``extract`` and a copy of ``taxa``.

    The files preserve any extra release columns. Returns the extract as downstream stages read it.
    """
    flows = release.with_all_columns("flows")
    taxa = release.with_all_columns("taxa")
    tables = {
        "extract": extract_flows(flows, sharks_and_rays(taxa), windows),
        "taxa": taxa,
    }
    publish_concurrently(out, tables, CSV)
    return read_extract(out)


def write_export_summary(
    extract: DataFrame, out: Workspace, period: Period = EXPORT_PERIOD
) -> DataFrame:
    """Stage 2: publish and return ``export_summary``; log its grand totals as a sanity check."""
    summary = out.publish("export_summary", shares.period_summary(extract, period), CSV)
    log.info(
        "export summary totals: %s", shares.summary_totals(summary).first().asDict()
    )
    return summary


def write_resolved(
    extract: DataFrame,
    release: Release,
    out: Workspace,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Stage 3: split the extract into species; publish and return the ``resolved`` flows.

    Also publishes three audit tables: ``source_totals`` reconciles flows with landings,
    ``control_totals`` has the tonnes to split and the ledger after each rank, and ``unallocated``
    holds the higher-rank flows that could not be allocated to any species.
    """
    checklist = normalize_taxonomy(release["taxonomy"])
    split = SpeciesSplit.run(extract, release["landings"], checklist, settings)
    tables = {
        "resolved": split.resolved,
        "source_totals": split.ledger.reconciliation,
        "control_totals": split.ledger.control_totals,
        "unallocated": split.unallocated,
    }
    return publish_concurrently(out, tables, CSV)["resolved"]


def write_species_table(
    resolved: DataFrame, out: Workspace, as_of: datetime.date | None = None
) -> DataFrame:
    """Stage 4: publish and return ``retained_exported``, and save a copy of the resolved flows.

    The copy is dated ``as_of``, which defaults to the current UTC date.
    """
    tables = {
        "retained_exported": species.retained_exported(resolved),
        dated_copy_name(as_of or today()): resolved,
    }
    return publish_concurrently(out, tables, CSV)["retained_exported"]


def dated_copy_name(as_of: datetime.date) -> str:
    """Return the table name for stage 4's dated copy of the resolved flows."""
    return f"resolved_{as_of:%Y%m%d}"


def today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.timezone.utc).date()


def read_extract(workspace: Workspace) -> DataFrame:
    """Read the extract written by stage 1."""
    return workspace.table("extract").read(schemas.FLOWS)


def read_taxa(workspace: Workspace) -> DataFrame:
    """Read the taxa table written by stage 1."""
    return workspace.table("taxa").read(schemas.TAXA)


def read_resolved(workspace: Workspace) -> DataFrame:
    """Read the resolved flows written by stage 3."""
    return workspace.table("resolved").read(schemas.RESOLVED)
