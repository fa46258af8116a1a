import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, day, input_file_name

from tests import odd_release as odd_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_flow,
    get_physical_plan,
    write_release,
)
from tradeflow.columns import CONSUMER, SOURCE, TONNES
from tradeflow.jobs import corrections
from tradeflow.operators.revisions import apply_revisions
from tradeflow.plans.releases_sql import MERGE_FLOW_REVISIONS
from tradeflow.plans.split import (
    refresh_resolved_flows,
    replay_revision_batches,
    resolved_release_changes,
)
from tradeflow.plans.split_sql import CORRECTED_SOURCE_FIGURES, REFRESH_RESOLVED_FLOWS
from tradeflow.sources.partitioned import IDLE
from tradeflow.sources.release import Release
from tradeflow.study import SplitSettings

REVISED_AT = datetime.datetime(2025, 11, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def three_sources(tmp_path_factory):
    return write_release(
        tmp_path_factory.mktemp("three-sources"),
        flows=[make_flow(source, tonnes=80) for source in ("AAA", "BBB", None)],
        taxa=[("g1 a", None, None, None, "chondrichthyes")],
        taxonomy=[("G1 a", *[None] * 5)],
        flow_revisions=[
            (1, REVISED_AT, REVISED_AT, "delete", *make_flow(None, tonnes=None)),
            (2, REVISED_AT, REVISED_AT, "upsert", *make_flow("BBB", tonnes=16)),
            (
                3,
                REVISED_AT,
                REVISED_AT,
                "upsert",
                *make_flow("AAA", tonnes=16, year=2020),
            ),
        ],
    )


def merge(release, workspace, condition):
    return corrections.merge_revisions(
        release, release["flow_revisions"].where(condition), workspace
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_merge_is_order_independent_and_idempotent(
    spark, odd_release, workspace, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    for days in ((4, 1), (3, 2), (1,)):
        merged_df = merge(
            Release(spark, odd_release), workspace, day("revised_at").isin(*days)
        )
    assert_matches_sql(merged_df, MERGE_FLOW_REVISIONS, odd_release)


@pytest.mark.parametrize("broadcast", [True, False])
def test_apply_revisions_materializes_latest_revisions(
    spark, odd_release, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    release = Release(spark, odd_release)
    revised_df = apply_revisions(release["flows"], release["flow_revisions"])
    assert "/flow_revisions." not in get_physical_plan(revised_df)
    assert_matches_sql(revised_df, MERGE_FLOW_REVISIONS, odd_release)
    unrevised_df = apply_revisions(release["flows"], release["flow_revisions"].limit(0))
    assert_same_rows(unrevised_df, release["flows"])


def test_merge_rewrites_only_affected_year_partition(spark, three_sources, workspace):
    release = Release(spark, three_sources)
    files_before = set(merge(release, workspace, "revision_id = 3").inputFiles())
    merged_df = merge(release, workspace, "revision_id = 2")
    rewritten_files = files_before ^ set(merged_df.inputFiles())
    assert {path.split("/")[-2] for path in rewritten_files} == {"part=of-hs12-2015"}
    assert files_before & set(merged_df.inputFiles())
    assert "Join" not in get_physical_plan(merged_df)


def test_refresh_rewrites_or_clears_only_affected_sources(
    spark, three_sources, workspace
):
    release = Release(spark, three_sources)

    def get_unaffected_file(resolved_df):
        return resolved_df.where(col(SOURCE) == "AAA").select(input_file_name()).first()

    unaffected_file = get_unaffected_file(
        corrections.refresh_resolved(release, workspace)
    )
    for _ in range(2):
        refreshed_df = refresh_resolved_flows(spark, three_sources, workspace.folder)
        assert_same_rows(refreshed_df.select(SOURCE, TONNES), [("AAA", 10), ("BBB", 2)])
    assert get_unaffected_file(refreshed_df) == unaffected_file
    with pytest.raises(ValueError, match="other inputs or settings"):
        corrections.refresh_resolved(release, workspace, SplitSettings(min_flow_t=5))


def test_incremental_refresh_applies_all_pending_merges(
    spark, three_sources, workspace
):
    release = Release(spark, three_sources)
    merge(release, workspace, "revision_id = 3")
    corrections.refresh_resolved(release, workspace)
    merge(release, workspace, "revision_id = 2")
    merge(release, workspace, "revision_id = 1")
    refreshed_df = corrections.refresh_resolved(release, workspace)
    assert_same_rows(refreshed_df.select(SOURCE, TONNES), [("AAA", 10), ("BBB", 2)])


def test_initial_refresh_includes_prior_merges(spark, odd_release, workspace):
    release = Release(spark, odd_release)
    in_first_batch = col(SOURCE).eqNullSafe("IDN")
    merge(release, workspace, in_first_batch)
    merge(release, workspace, ~in_first_batch)
    refreshed_df = corrections.refresh_resolved(release, workspace)
    assert_matches_sql(refreshed_df, REFRESH_RESOLVED_FLOWS, odd_release)


def test_replay_logs_each_month_once_after_failure_between_merge_and_refresh(
    spark, tmp_path, workspace, monkeypatch
):
    tables = odd_rows.tables()
    late_october = REVISED_AT - datetime.timedelta(seconds=1)
    revisions = [
        (
            revision_id,
            revised_at,
            late_october if revision_id % 2 else REVISED_AT,
            *rest,
        )
        for revision_id, revised_at, _, *rest in tables.pop("flow_revisions")
    ]
    october_revisions = [revision for revision in revisions if revision[2] < REVISED_AT]
    release_dirs_by_month = {
        "2025-10-01": write_release(
            tmp_path / "october", **tables, flow_revisions=october_revisions
        ),
        "2025-11-01": write_release(
            tmp_path / "november", **tables, flow_revisions=revisions
        ),
    }
    original_refresh = corrections.refresh_resolved

    def fail_november_refresh(release, out, settings):
        if corrections.merged_flows(out).current().number == 3:
            raise InterruptedError
        return original_refresh(release, out, settings)

    monkeypatch.setattr(corrections, "refresh_resolved", fail_november_refresh)
    with pytest.raises(InterruptedError):
        replay_revision_batches(
            spark, release_dirs_by_month["2025-11-01"], workspace.folder
        )
    log_df = replay_revision_batches(
        spark, release_dirs_by_month["2025-11-01"], workspace.folder
    )
    assert log_df.select("batch_month").distinct().count() == 2
    for month, release_dir in release_dirs_by_month.items():
        month_log_df = log_df.where(col("batch_month") == month).drop("batch_month")
        assert_matches_sql(month_log_df, CORRECTED_SOURCE_FIGURES, release_dir)


def test_replay_writes_unrevised_flows_once(spark, tmp_path, workspace):
    december = REVISED_AT + datetime.timedelta(days=30)
    release_dir = write_release(
        tmp_path / "release",
        flows=[
            make_flow("AAA", tonnes=80),
            *[make_flow("AAA", tonnes=8, consumer="DDD")] * 50,
        ],
        taxa=[("g1 a", None, None, None, "chondrichthyes")],
        taxonomy=[("G1 a", *[None] * 5)],
        flow_revisions=[
            (1, REVISED_AT, REVISED_AT, "upsert", *make_flow("AAA", tonnes=16)),
            (2, december, december, "delete", *make_flow("AAA", tonnes=None)),
        ],
    )
    assert_same_rows(
        replay_revision_batches(spark, release_dir, workspace.folder),
        [
            (REVISED_AT.date(), "AAA", 51, 416, 52, 0),
            (december.date(), "AAA", 50, 400, 50, 0),
        ],
    )
    written_files = Path(workspace.path(corrections.MERGED_FLOWS)).rglob("*.parquet")
    consumers = [
        name
        for path in written_files
        for name in pq.read_table(path)[CONSUMER].to_pylist()
    ]
    assert consumers.count("DDD") == 50


@pytest.fixture(scope="module")
def two_months(tmp_path_factory):
    """Return a release with null keys, duplicates and null tonnes, and its expected replay log."""
    december = REVISED_AT + datetime.timedelta(days=30)
    unrevised = [make_flow(None, tonnes=16)] * 2 + [
        make_flow("AAA", tonnes=None, year=None)
    ]
    release_dir = write_release(
        tmp_path_factory.mktemp("two-months"),
        flows=[
            make_flow("AAA", tonnes=80),
            make_flow("AAA", tonnes=8, year=2016),
            make_flow("BBB"),
            *unrevised,
        ],
        taxa=[("g1 a", None, None, None, "chondrichthyes")],
        taxonomy=[("G1 a", *[None] * 5)],
        flow_revisions=[
            *[(1, REVISED_AT, REVISED_AT, "upsert", *make_flow("AAA", tonnes=16))] * 2,
            (2, december, december, "delete", *make_flow("BBB", tonnes=None)),
        ],
    )
    source_metrics = [("AAA", 3, 24, 3, 0), (None, 2, 32, 4, 0)]
    expected_log = [
        (month.date(), *row)
        for month in (REVISED_AT, december)
        for row in source_metrics
    ]
    return release_dir, [*expected_log, (REVISED_AT.date(), "BBB", 1, 1, 0, 0)]


def test_later_batches_do_not_scan_unrevised_flows(
    spark, two_months, workspace, monkeypatch
):
    release_dir, expected_log = two_months
    original_refresh = corrections.refresh_resolved
    corrupted_files = []

    def corrupt_idle_partition_after_november(release, out, settings):
        resolved_df = original_refresh(release, out, settings)
        merged_table = corrections.merged_flows(out)
        if merged_table.current().number == 2:
            corrupted_files.extend(
                Path(merged_table.folder).rglob(f"part={IDLE}/*.parquet")
            )
            for path in corrupted_files:
                # Deliberately corrupt these files so that any later scan of them fails.
                path.write_bytes(b"unreadable")
        return resolved_df

    monkeypatch.setattr(
        corrections, "refresh_resolved", corrupt_idle_partition_after_november
    )
    assert_same_rows(
        replay_revision_batches(spark, release_dir, workspace.folder), expected_log
    )
    assert corrupted_files


def test_replay_handles_table_partitioned_for_different_revisions(
    spark, two_months, workspace
):
    release_dir, expected_log = two_months
    release = Release(spark, release_dir)
    november_df = release["flow_revisions"].where("revision_id = 1")
    corrections.merge_revisions(
        release, november_df.limit(0), workspace, upcoming=november_df
    )
    assert_same_rows(
        replay_revision_batches(spark, release_dir, workspace.folder), expected_log
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_merge_accepts_batch_not_in_upcoming_revisions(
    spark, odd_release, workspace, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    release = Release(spark, odd_release)
    is_upcoming = col(SOURCE).eqNullSafe("IDN")
    upcoming_df = release["flow_revisions"].where(is_upcoming)
    stored_df = corrections.merge_revisions(
        release, upcoming_df.limit(0), workspace, upcoming_df
    )
    assert_same_rows(stored_df, release["flows"])
    merge(release, workspace, is_upcoming)
    assert_matches_sql(
        merge(release, workspace, ~is_upcoming), MERGE_FLOW_REVISIONS, odd_release
    )


def test_resolved_release_changes_excludes_unchanged_rows(spark, three_sources):
    assert_same_rows(
        resolved_release_changes(spark, three_sources),
        [
            ("BBB", "g1 a", "disaggregated", 10, 2, -8),
            (None, "g1 a", "disaggregated", 10, 0, -10),
        ],
    )


def test_merge_rejects_table_built_from_different_release(
    spark, odd_release, empty_release, workspace
):
    revisions_df = Release(spark, odd_release)["flow_revisions"]
    corrections.merge_revisions(Release(spark, empty_release), revisions_df, workspace)
    with pytest.raises(ValueError, match="other inputs or settings"):
        corrections.merge_revisions(
            Release(spark, odd_release), revisions_df, workspace
        )
