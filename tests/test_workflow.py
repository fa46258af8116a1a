import datetime
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_flow,
    create_df,
    write_release,
)
from tradeflow.columns import PROVENANCE, SOURCE, TONNES, YEAR
from tradeflow.jobs import stages
from tradeflow.jobs.run_settings import RunSettings
from tradeflow.jobs.workflow import run_stages, source_overview
from tradeflow.operators.species_split import LATENT
from tradeflow.plans.releases_sql import EXTRACT_FLOWS
from tradeflow.plans.species import run_custom_study
from tradeflow.plans.species_sql import RUN_ALL_STAGES, RUN_CUSTOM_STUDY
from tradeflow.plans.split import latent_flows
from tradeflow.schemas import FLOWS, SchemaError
from tradeflow.sources.published import CSV
from tradeflow.sources.release import Release
from tradeflow.study import Period, SplitSettings

DAY = datetime.date(2026, 2, 3)
STAGE_TABLES = {
    1: "extract",
    2: "export_summary",
    3: "resolved",
    4: "retained_exported",
}


@contextmanager
def redoing(workspace, *numbers):
    """Assert that the enclosed block writes the outputs of exactly the given stages."""
    before = {
        stage: workspace.table(name).current() for stage, name in STAGE_TABLES.items()
    }
    yield
    after = {
        stage: workspace.table(name).current() for stage, name in STAGE_TABLES.items()
    }
    assert [stage for stage in before if after[stage] != before[stage]] == list(numbers)


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, odd_release, workspace, monkeypatch
):
    release = Release(spark, odd_release)

    def fail_after_first_output(extract, release, out, settings):
        out.publish("resolved", extract, CSV)
        raise InterruptedError

    with redoing(workspace, 1, 2, 3), monkeypatch.context() as patch:
        patch.setattr(stages, "write_resolved", fail_after_first_output)
        patch.setattr(stages, "today", lambda: DAY)
        with pytest.raises(InterruptedError):
            run_stages(release, workspace)
    with redoing(workspace, 3, 4):
        assert_matches_sql(run_stages(release, workspace), RUN_ALL_STAGES, odd_release)
    with redoing(workspace):
        run_stages(release, workspace, settings=RunSettings())

    with redoing(workspace, 2):
        run_stages(
            release, workspace, settings=RunSettings(summary_years=Period(2015, 2016))
        )
    with redoing(workspace, 3, 4):
        stricter_settings = replace(
            RunSettings.recorded(workspace), split=SplitSettings(min_flow_t=5)
        )
        run_stages(release, workspace, settings=stricter_settings)
    with redoing(workspace, 1, 2, 3, 4):
        run_custom_study(spark, odd_release, workspace.folder)
    with redoing(workspace):
        run_stages(release, workspace)
    assert_matches_sql(source_overview(workspace), RUN_CUSTOM_STUDY, odd_release)
    (dated_copy_path,) = Path(workspace.folder).glob("resolved_*")
    assert dated_copy_path.name == "resolved_20260203"


def test_modifying_nested_input_file_changes_fingerprint(spark, tmp_path):
    part_file = tmp_path / "landings.csv" / "north" / "part.csv"
    part_file.parent.mkdir(parents=True)
    part_file.write_text("country,species,landings\nAAA,G a,1\n")
    original_fingerprint = Release(spark, tmp_path).stamp(["landings"])
    assert Release(spark, tmp_path).stamp(["landings"]) == original_fingerprint
    part_file.write_text("country,species,landings\nAAA,G a,2\n")
    assert Release(spark, tmp_path).stamp(["landings"]) != original_fingerprint


def test_country_code_na_remains_distinct_from_null(spark, tmp_path, workspace):
    release_dir = write_release(
        tmp_path / "release",
        flows=[make_flow("NA", tonnes=80), make_flow(None, tonnes=16)],
        taxa=[("g1 a", None, None, None, "chondrichthyes")],
        taxonomy=[("G1 a", *[None] * 5)],
        landings=[("NA", "G1 a", 30.0)],
    )
    run_stages(Release(spark, release_dir), workspace, [1, 2, 3])
    extract_df = stages.read_extract(workspace)
    assert_same_rows(extract_df.select(SOURCE, TONNES), [("NA", 80), (None, 16)])
    assert_same_rows(
        workspace.table("export_summary").read().select(SOURCE), [("NA",), (None,)]
    )
    latent_df = stages.read_resolved(workspace).where(col(PROVENANCE) == LATENT)
    assert_same_rows(latent_df, latent_flows(spark, release_dir))
    assert_same_rows(latent_df.select(SOURCE, TONNES), [("NA", 20)])


def test_invalid_input_for_later_stage_fails_before_any_write(
    spark, odd_release, workspace
):
    release = Release(spark, odd_release, landings=f"{odd_release}/countries.parquet")
    with pytest.raises(SchemaError, match="landings"):
        run_stages(release, workspace)
    assert not Path(workspace.folder).exists()


def test_selected_stage_requires_upstream_output(spark, odd_release, workspace):
    release = Release(spark, odd_release)
    with pytest.raises(FileNotFoundError, match="extract"):
        run_stages(release, workspace, [2])
    run_stages(release, workspace, [1])
    (output,) = run_stages(release, workspace, [2]).collect()
    assert output.output_name == "export_summary"


def test_extra_columns_are_written_to_extract_but_not_read_downstream(
    spark, odd_release, tmp_path, workspace
):
    wide_flows_path = str(tmp_path / "wide.parquet")
    flows_df = Release(spark, odd_release)["flows"]
    flows_df.select(lit("sea").alias("habitat.type"), "*").write.parquet(
        wide_flows_path
    )
    stages.write_extract(Release(spark, odd_release, flows=wide_flows_path), workspace)
    extract_df = workspace.table("extract").read()
    assert extract_df.columns == [*FLOWS.names, "habitat.type"]
    assert {row[-1] for row in extract_df.collect()} == {"sea"}
    assert_matches_sql(stages.read_extract(workspace), EXTRACT_FLOWS, odd_release)


def test_stage_rejects_upstream_output_with_missing_column(spark, workspace):
    workspace.publish("extract", create_df(spark, FLOWS, [make_flow()]).drop(YEAR), CSV)
    with pytest.raises(SchemaError, match="year is missing"):
        stages.read_extract(workspace)
