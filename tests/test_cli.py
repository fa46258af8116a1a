import csv
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tradeflow.cli import main
from tradeflow.columns import SOURCE
from tradeflow.plans import species_sql, trade_sql
from tradeflow.plans.releases_sql import MERGE_FLOW_REVISIONS, SAVE_SPLICED_SERIES
from tradeflow.plans.split_sql import REFRESH_RESOLVED_FLOWS


@pytest.fixture(scope="module")
def staged(spark, odd_release, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("staged"))
    for command in ("extract", "resolve"):
        main([command, "--release", odd_release, "--out", output_dir])
    return output_dir


@pytest.mark.parametrize(
    ("command", "sql", "n_tables"),
    [("trade-report", trade_sql, 14), ("resolved-report", species_sql, 7)],
)
def test_report_tables_match_reference_sql(
    staged, odd_release, workspace, command, sql, n_tables
):
    main(
        [
            command,
            "--release",
            odd_release,
            "--staged",
            staged,
            "--out",
            workspace.folder,
        ]
    )
    report = workspace.section(command.replace("-", "_"))
    table_names = {path.name for path in Path(report.folder).glob("[a-z]*")}
    assert len(table_names) == n_tables
    for name in table_names - {"country_profile"}:
        assert_matches_sql(
            report.table(name).read(), getattr(sql, name.upper()), odd_release
        )


def test_csv_output_is_readable_by_standard_parser(staged):
    main(["export-summary", "--out", staged, "--years", "2013-2020", "--show", "0"])
    (part_file,) = Path(staged, "export_summary").glob("*.csv")
    header, *rows = csv.reader(part_file.read_text().splitlines())
    assert header == [
        SOURCE,
        "export_percent_ave",
        "landings_quantity_t",
        "export_quantity_t",
    ]
    assert "NA" in [row[0] for row in rows]


def test_edition_windows_are_configurable(odd_release, workspace):
    table_arg = f"flows={odd_release}/flows.parquet"
    main(
        [
            "splice",
            "--table",
            table_arg,
            "--out",
            workspace.folder,
            "--window",
            "HS12=-2014",
        ]
    )
    expected_sql = f"{SAVE_SPLICED_SERIES} AND year IN (2013, 2014)"
    assert_matches_sql(
        workspace.table("spliced_series").read(), expected_sql, odd_release
    )


def test_refresh_uses_stored_merged_flows(spark, odd_release, workspace):
    main(["refresh", "--release", odd_release, "--out", workspace.folder])
    sql_by_table = {
        "current_resolved": REFRESH_RESOLVED_FLOWS,
        "merged_flows": MERGE_FLOW_REVISIONS,
    }
    for name, sql in sql_by_table.items():
        main(["export", name, "--out", workspace.folder])
        assert_matches_sql(
            spark.read.parquet(workspace.path(f"exports/{name}")), sql, odd_release
        )


def test_run_preserves_custom_extract_and_is_not_invalidated_by_report(
    odd_release, workspace
):
    common_args = ["--release", odd_release, "--out", workspace.folder, "--show", "0"]
    main(["extract", *common_args, "--window", "HS12=-2014"])
    extract = workspace.table("extract").current()
    main(["run", *common_args, "--ranks", "species", "genus"])
    commits = {
        path: path.read_text() for path in Path(workspace.folder).glob("*/_COMMIT.json")
    }
    main(["resolved-report", *common_args])
    main(["run", *common_args])
    assert {path: path.read_text() for path in commits} == commits
    assert workspace.table("extract").current() == extract
    assert workspace.table("retained_exported").current().file_format == "csv"


def test_named_query_can_be_listed_and_saved(odd_release, workspace, capsys):
    main(["queries"])
    assert "channel_series: World consumption" in capsys.readouterr().out
    main(
        [
            "query",
            "channel_series",
            odd_release,
            "--save",
            workspace.folder,
            "--format",
            "csv",
        ]
    )
    saved_df = workspace.table("channel_series").read()
    assert_matches_sql(saved_df, trade_sql.CHANNEL_SERIES, odd_release)


def test_missing_input_exits_with_error_message(workspace, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["validate", "--release", str(tmp_path), "--out", workspace.folder])
    assert "table flows is not at" in capsys.readouterr().err
