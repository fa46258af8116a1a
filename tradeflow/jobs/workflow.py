"""Run the four pipeline stages in order, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tradeflow.columns import SOURCE, TONNES
from tradeflow.functions.aggregates import total
from tradeflow.functions.years import validate_windows
from tradeflow.jobs import stages
from tradeflow.jobs.run_settings import RunSettings
from tradeflow.operators.joins import full_outer_totals
from tradeflow.operators.shares import CATCH
from tradeflow.sources.published import Workspace
from tradeflow.sources.release import Release

log = logging.getLogger(__name__)

ALL_STAGES = (1, 2, 3, 4)


@dataclass(frozen=True)
class _Output:
    table: str
    tonnes: str | None = TONNES


@dataclass(frozen=True)
class _Stage:
    run: Callable[[Workspace], object]
    outputs: Mapping[str, _Output]
    side_tables: tuple[str, ...] = ()
    from_release: tuple[str, ...] = ()
    from_workspace: tuple[str, ...] = ()
    settings: object = None


def run_stages(
    release: Release,
    workspace: Workspace,
    stage_numbers: Collection[int] = ALL_STAGES,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Run the selected stages and return the row count and total tonnes of each output.

    Each output is stamped with a fingerprint of its inputs and settings. A stage is skipped if all
    its outputs match the current fingerprint, so a new release or threshold reruns the affected
    stage and every stage downstream of it.

    Settings are persisted in the workspace and reused if a restart does not provide any.
    """
    saved_settings = RunSettings.recorded(workspace)
    settings = settings or saved_settings
    settings = replace(
        settings, as_of=settings.as_of or saved_settings.as_of or stages.today()
    )
    validate_windows(settings.windows)
    all_stages = _build_stages(release, settings)
    selected_stages = {number: all_stages[number] for number in sorted(stage_numbers)}
    for stage in selected_stages.values():
        release.check(*stage.from_release)
    if settings != saved_settings:
        settings.record(workspace)
    for number, stage in selected_stages.items():
        upstream_ids = [
            workspace.table(name).finished().write_id for name in stage.from_workspace
        ]
        fingerprint = release.stamp(stage.from_release, upstream_ids, stage.settings)
        tables = [
            *(output.table for output in stage.outputs.values()),
            *stage.side_tables,
        ]
        commits = (workspace.table(name).current() for name in tables)
        if all(commit and commit.stamp == fingerprint for commit in commits):
            log.info("stage %d is already finished", number)
        else:
            log.info("running stage %d", number)
            stage.run(replace(workspace, stamp=fingerprint))
    metrics = (
        _compute_output_metrics(workspace, number, name, output)
        for number, stage in selected_stages.items()
        for name, output in stage.outputs.items()
    )
    return reduce(DataFrame.union, metrics)


def source_overview(workspace: Workspace) -> DataFrame:
    """Return a run's extract row count, export summary and resolved tonnes for each source."""
    summary = workspace.table("export_summary").read()
    extract = stages.read_extract(workspace).select(
        SOURCE, lit(1).alias("n_extract_rows")
    )
    resolved = stages.read_resolved(workspace).select(
        SOURCE, col(TONNES).alias("resolved_t")
    )
    reported = extract.unionByName(summary, allowMissingColumns=True)
    totals = full_outer_totals(reported, resolved, [SOURCE])
    return totals.fillna(0, ["n_extract_rows", "resolved_t"])


def _build_stages(release: Release, settings: RunSettings) -> dict[int, _Stage]:
    windows = tuple(settings.windows)
    years = settings.summary_years
    split, as_of = settings.split, settings.as_of
    return {
        1: _Stage(
            lambda out: stages.write_extract(release, out, windows),
            outputs={"extract": _Output("extract"), "taxa": _Output("taxa", None)},
            from_release=("flows", "taxa"),
            settings=windows,
        ),
        2: _Stage(
            lambda out: stages.write_export_summary(
                stages.read_extract(out), out, years
            ),
            outputs={"export_summary": _Output("export_summary", CATCH)},
            from_workspace=("extract",),
            settings=years,
        ),
        3: _Stage(
            lambda out: stages.write_resolved(
                stages.read_extract(out), release, out, split
            ),
            outputs={"resolved": _Output("resolved")},
            side_tables=stages.SPLIT_ACCOUNTS,
            from_release=("taxonomy", "landings"),
            from_workspace=("extract",),
            settings=split,
        ),
        4: _Stage(
            lambda out: stages.write_species_table(
                stages.read_resolved(out), out, as_of
            ),
            outputs={
                "retained_exported": _Output(
                    "retained_exported", "exported + retained + unclassified"
                ),
                "resolved_copy": _Output(stages.dated_copy_name(as_of)),
            },
            from_workspace=("resolved",),
        ),
    }


def _compute_output_metrics(
    workspace: Workspace, stage: int, name: str, output: _Output
) -> DataFrame:
    tonnes = total(expr(output.tonnes)) if output.tonnes else lit(None).cast("double")
    return (
        workspace.table(output.table)
        .read()
        .select(
            lit(name).alias("output_name"),
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            tonnes.alias("tonnes"),
        )
    )
