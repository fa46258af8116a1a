"""Command-line interface. Run ``python -m tradeflow <command> --help`` for details on each job."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tradeflow import study
from tradeflow.jobs import corrections, loading, reporting, stages, workflow
from tradeflow.jobs.run_settings import RunSettings
from tradeflow.operators.revisions import overlay_to_snapshot
from tradeflow.plans.catalog import named_queries
from tradeflow.plans.inputs import Study
from tradeflow.runtime.session import build_session
from tradeflow.sources.lines import read_numbered_lines
from tradeflow.sources.partitioned import PartitionedTable
from tradeflow.sources.published import CSV, PARQUET, Workspace
from tradeflow.streaming import deliveries, flows, revisions
from tradeflow.streaming.sinks import StreamingTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Settings = TypeVar("Settings", RunSettings, study.SplitSettings)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tradeflow").setLevel(logging.INFO)
    try:
        result = args.command(build_session(dict(args.conf or ())), args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"tradeflow: {exc}\n")
    if result is not None and args.show:
        result.show(args.show, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected stages (all four by default), skipping completed ones."""
    return _run_stages(spark, args, *(args.stage or workflow.ALL_STAGES))


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage 1: extract the shark and ray food flows from a release."""
    return _run_stages(spark, args, 1)


def _export_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage 2: write each exporter's mean export share, catch and exports."""
    return _run_stages(spark, args, 2)


def _resolve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage 3: split the extract into species and show the control totals."""
    _run_stages(spark, args, 3)
    return Workspace(spark, args.out).table("control_totals").read()


def _species_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage 4: write the retained and exported tonnes per species."""
    return _run_stages(spark, args, 4)


def _trade_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the trade report tables from the output of stage 1."""
    release, out = _open_study_and_workspace(spark, args)
    staged = Workspace(spark, args.staged or args.out)
    inputs = stages.read_extract(staged), stages.read_taxa(staged), release["countries"]
    return reporting.write_trade_report(*inputs, out, args.format)


def _resolved_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the species-level report tables from the output of stages 1 and 3."""
    release, out = _open_study_and_workspace(spark, args)
    staged = Workspace(spark, args.staged or args.out)
    inputs = (
        stages.read_resolved(staged),
        stages.read_extract(staged),
        stages.read_taxa(staged),
    )
    lookups = release["taxonomy"], release["risk_status"]
    return reporting.write_resolved_report(*inputs, *lookups, out, args.format)


def _splice(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Splice the flows of all taxa across customs editions and write the series as Parquet."""
    windows = args.windows or study.FOUR_EDITION_WINDOWS
    return loading.write_spliced_series(
        *_open_study_and_workspace(spark, args), windows
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks and write the invalid flows for review."""
    return loading.validate_release(*_open_study_and_workspace(spark, args))


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load delivered CSV flow files, quarantining malformed lines."""
    release, out = _open_study_and_workspace(spark, args)
    lines = (
        read_numbered_lines(spark, args.files)
        if args.files
        else release["flow_csv_lines"]
    )
    return loading.load_deliveries(lines, out)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of corrections into the stored flow table."""
    release, out = _open_study_and_workspace(spark, args)
    return corrections.merge_revisions(release, release["flow_revisions"], out)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a batch of corrections and recompute the split for producers with pending changes."""
    _merge(spark, args)
    return corrections.refresh_resolved(
        *_open_study_and_workspace(spark, args),
        _apply_cli_overrides(study.DEFAULT_SPLIT, args),
    )


_STREAMS: dict[str, Callable[[Study, Workspace], StreamingTable]] = {
    "extract": lambda r, out: flows.live_extract(r.stream("flows"), r["taxa"], out),
    "export-shares": lambda r, out: flows.live_export_shares(
        r.stream("flows"), r["taxa"], out
    ),
    "drawdown": lambda r, out: flows.live_drawdown(
        r.stream("flows"), r["taxa"], r.checklist(), r["landings"], out
    ),
    "deliveries": lambda r, out: deliveries.live_deliveries(
        r.stream("flow_csv_lines"), out
    ),
    "receipts": lambda r, out: deliveries.live_receipts(out),
    "revisions": lambda r, out: revisions.live_latest_revisions(
        r.stream("flow_revisions"), out
    ),
    "activity": lambda r, out: revisions.live_revision_activity(
        r.stream("flow_revisions"), out
    ),
}


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a streaming table from the available files, either once or continuously."""
    table = _STREAMS[args.live_table](*_open_study_and_workspace(spark, args))
    if not args.follow:
        return table.catch_up()
    table.follow(args.follow).awaitTermination()
    return table.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a release."""
    queries = named_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name}; the command 'queries' lists them"
        )
    result = queries[args.name](spark, args.folder)
    if args.save:
        return Workspace(spark, args.save).publish(args.name, result, args.format)
    return result


def _list_queries(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a table maintained by corrections or a stream to plain files for external tools."""
    out = Workspace(spark, args.out)
    df = PartitionedTable(spark, out.path(args.stored_table)).read()
    if args.stored_table == corrections.MERGED_FLOWS:
        df = overlay_to_snapshot(df)
    return out.section("exports").publish(args.stored_table, df, args.format)


def _open_study_and_workspace(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Study, Workspace]:
    return Study(spark, args.release, **dict(args.table or ())), Workspace(
        spark, args.out
    )


def _run_stages(
    spark: SparkSession, args: argparse.Namespace, *stage_numbers: int
) -> DataFrame:
    """Run stages with the workspace's saved settings, overridden by any CLI options."""
    release, out = _open_study_and_workspace(spark, args)
    settings = _apply_cli_overrides(RunSettings.recorded(out), args)
    settings = replace(settings, split=_apply_cli_overrides(settings.split, args))
    return workflow.run_stages(release, out, stage_numbers, settings)


def _apply_cli_overrides(settings: Settings, args: argparse.Namespace) -> Settings:
    """Return a copy of ``settings`` with fields overridden by CLI options of the same name."""
    options = {
        field.name: getattr(args, field.name, None) for field in fields(settings)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
        if value is not None
    }
    return replace(settings, **overrides)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", maxsplit=1)
    return name, value


def _parse_period(text: str) -> study.Period:
    first, last = text.split("-")
    return study.Period(int(first), int(last))


def _parse_edition_window(text: str) -> study.EditionWindow:
    edition, years = _parse_assignment(text)
    first, last = years.split("-")
    return study.EditionWindow(edition, int(first) if first else None, int(last))


def _option(help_text: str, **kwargs: object) -> dict[str, object]:
    return {"help": help_text, **kwargs}


def _repeatable_option(
    help_text: str, parse: Callable[[str], object], metavar: str
) -> dict[str, object]:
    return _option(
        f"{help_text}; may be repeated", type=parse, metavar=metavar, action="append"
    )


_OPTIONS = {
    "name": _option("name of the query"),
    "folder": _option("folder to read"),
    "live_table": _option("table to keep current", choices=list(_STREAMS)),
    "stored_table": _option(
        "table to copy, such as merged_flows or live_export_shares"
    ),
    "--release": _option("folder with the input tables"),
    "--table": _repeatable_option(
        "location of one input table", _parse_assignment, "NAME=PATH"
    ),
    "--out": _option("workspace folder for the output tables", required=True),
    "--staged": _option("workspace that the stages wrote to, if it is not --out"),
    "--save": _option("workspace folder in which to publish the result"),
    "--files": _option(
        "delivered CSV files, if their lines are not a table of the release"
    ),
    "--format": _option(
        "format of the output tables", choices=[PARQUET, CSV], default=PARQUET
    ),
    "--stage": _option(
        "stages to run", type=int, nargs="+", choices=workflow.ALL_STAGES
    ),
    "--window": {
        **_repeatable_option(
            "years that an edition supplies",
            _parse_edition_window,
            "EDITION=[FIRST]-LAST",
        ),
        "dest": "windows",
    },
    "--years": _option(
        "years to summarise, as FIRST-LAST", type=_parse_period, dest="summary_years"
    ),
    "--period": _option("years to average, as FIRST-LAST", type=_parse_period),
    "--min-flow-t": _option("least mean flow", type=float),
    "--min-landings-t": _option("least landings line", type=float),
    "--ranks": _option(
        "ranks to split, in order", nargs="+", choices=list(study.RANK_COLUMNS)
    ),
    "--as-of": _option(
        "date of the copy of the resolved flows", type=datetime.date.fromisoformat
    ),
    "--follow": _option("keep running, with a batch this often, such as '1 minute'"),
    "--conf": _repeatable_option("Spark setting", _parse_assignment, "KEY=VALUE"),
    "--show": _option("rows of the result to print", type=int, default=20),
}
_IO_OPTIONS = ("--release", "--table", "--out")
_SPLIT_OPTIONS = ("--period", "--min-flow-t", "--min-landings-t", "--ranks")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "run": (
        _run,
        (*_IO_OPTIONS, "--stage", "--window", "--years", *_SPLIT_OPTIONS, "--as-of"),
    ),
    "extract": (_extract, (*_IO_OPTIONS, "--window")),
    "export-summary": (_export_summary, ("--out", "--years")),
    "resolve": (_resolve, (*_IO_OPTIONS, *_SPLIT_OPTIONS)),
    "species-table": (_species_table, ("--out", "--as-of")),
    "trade-report": (_trade_report, (*_IO_OPTIONS, "--staged", "--format")),
    "resolved-report": (_resolved_report, (*_IO_OPTIONS, "--staged", "--format")),
    "splice": (_splice, (*_IO_OPTIONS, "--window")),
    "validate": (_validate, _IO_OPTIONS),
    "load-csv": (_load_csv, (*_IO_OPTIONS, "--files")),
    "merge": (_merge, _IO_OPTIONS),
    "refresh": (_refresh, (*_IO_OPTIONS, *_SPLIT_OPTIONS)),
    "stream": (_stream, ("live_table", *_IO_OPTIONS, "--follow")),
    "query": (_query, ("name", "folder", "--save", "--format")),
    "queries": (_list_queries, ()),
    "export": (_export, ("stored_table", "--out", "--format")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradeflow", description="Seafood trade analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, release=None, table=None)
        for option in (*options, "--conf", "--show"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
