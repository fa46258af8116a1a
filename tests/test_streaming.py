"""Test that streaming results match batch results regardless of batching, order or restarts."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_release as odd_rows
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_flow,
    session_settings,
    write_release,
)
from tradeflow.operators.deliveries import accepted_rows, rejected_lines
from tradeflow.plans import streams, streams_sql
from tradeflow.plans.releases_sql import LOAD_FLOW_CSV, REJECTED_CSV_LINES
from tradeflow.runtime.scratch import get_application_folder
from tradeflow.schemas import INPUT_TABLES, SchemaError
from tradeflow.sources.partitioned import PartitionedTable, partition_by_values
from tradeflow.sources.release import Release
from tradeflow.streaming.deliveries import live_deliveries
from tradeflow.streaming.flows import live_export_shares
from tradeflow.streaming.sinks import build_upsert_sink

STREAMED_TABLE_BY_QUERY = {
    "stream_extract_flows": "flows",
    "stream_export_shares": "flows",
    "stream_ledger_drawdown": "flows",
    "stream_csv_deliveries": "flow_csv_lines",
    "stream_latest_revisions": "flow_revisions",
    "stream_revision_activity": "flow_revisions",
}


def delete_last_commits(workspace):
    """Delete each checkpoint's last commit to simulate a crash just after a batch is written."""
    for commits_dir in Path(workspace.path("_checkpoints")).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLE_BY_QUERY)
def test_stream_recovers_from_crash_between_batches(
    spark, odd_release, tmp_path, workspace, name
):
    streamed_table = STREAMED_TABLE_BY_QUERY[name]
    input_dir = tmp_path / "release" / f"{streamed_table}.parquet"
    input_dir.mkdir(parents=True)
    for static_table in ("taxa", "taxonomy", "landings"):
        (input_dir.parent / f"{static_table}.parquet").symlink_to(
            f"{odd_release}/{static_table}.parquet"
        )
    rows = odd_rows.tables()[streamed_table]
    random.Random(1).shuffle(rows)

    def ingest_batch(index):
        pq.write_table(
            create_arrow_table(rows[index::3], INPUT_TABLES[streamed_table]),
            input_dir / f"{index}.parquet",
        )
        return getattr(streams, name)(spark, str(input_dir.parent), workspace.folder)

    ingest_batch(0)
    ingest_batch(1)
    delete_last_commits(workspace)
    assert_matches_sql(ingest_batch(2), getattr(streams_sql, name.upper()), odd_release)
    if streamed_table == "flow_revisions":
        (offsets_file,) = Path(workspace.path("_checkpoints")).glob("*/offsets/0")
        assert "RocksDBStateStoreProvider" in offsets_file.read_text()
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )


def test_first_batch_writes_one_file_per_small_partition(spark, tmp_path):
    revised_at = datetime.datetime(2025, 11, 1, tzinfo=datetime.timezone.utc)
    sources = [None, "", *(f"S{i}" for i in range(40))]
    flows = [
        make_flow(source, tonnes=None, year=year)
        for source in sources
        for year in (2015, None)
    ]
    revisions = [
        (i, revised_at, revised_at, "upsert", *row) for i, row in enumerate(flows * 2)
    ]
    release_dir = write_release(tmp_path, flow_revisions=revisions * 2)
    latest_df = streams.stream_latest_revisions(spark, release_dir)
    assert len(latest_df.inputFiles()) == 2
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_REVISIONS, release_dir)


def test_handles_empty_first_batch(spark, empty_release):
    latest_df = streams.stream_latest_revisions(spark, empty_release)
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_REVISIONS, empty_release)


def test_upsert_sink_does_not_accumulate_files_across_batches(
    spark, tmp_path, workspace
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(50):
        pq.write_table(pa.table({"key": ["a", "b"]}), input_dir / f"{i}.parquet")
    keys_df = (
        spark.readStream.schema("key string")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    initial_scratch_paths = set(Path(get_application_folder(spark)).iterdir())
    sink = build_upsert_sink(
        workspace,
        "counts",
        keys_df.groupBy("key").count(),
        ["key"],
        partition_by_values("key"),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(sink.catch_up(), [("a", 50), ("b", 50)])
    assert len(list(Path(workspace.path("counts")).rglob("*.parquet"))) == 4
    assert set(Path(get_application_folder(spark)).iterdir()) == initial_scratch_paths


def test_streamed_deliveries_store_valid_rows_and_quarantine_invalid_lines(
    spark, odd_release, workspace
):
    lines_df = Release(spark, odd_release).stream("flow_csv_lines")
    stored_df = live_deliveries(lines_df, workspace).catch_up()
    assert_matches_sql(accepted_rows(stored_df), LOAD_FLOW_CSV, odd_release)
    assert_matches_sql(rejected_lines(stored_df), REJECTED_CSV_LINES, odd_release)


def test_daily_activity_uses_utc_regardless_of_session_time_zone(spark, odd_release):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        activity_df = streams.stream_revision_activity(spark, odd_release)
    assert_matches_sql(activity_df, streams_sql.STREAM_REVISION_ACTIVITY, odd_release)


@pytest.mark.parametrize("name", ["stream_csv_deliveries", "stream_revision_activity"])
def test_output_is_empty_without_input_files(spark, tmp_path, name):
    (tmp_path / f"{STREAMED_TABLE_BY_QUERY[name]}.parquet").mkdir()
    assert getattr(streams, name)(spark, str(tmp_path)).isEmpty()


def test_running_stream_processes_one_file_per_batch(
    spark, odd_release, tmp_path, workspace
):
    release = Release(spark, odd_release)
    release["flows"].repartition(3).write.parquet(str(tmp_path / "flows.parquet"))
    stream_df = Release(spark, str(tmp_path)).stream("flows", files_per_batch=1)
    sink = live_export_shares(stream_df, release["taxa"], workspace)
    query = sink.follow(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        PartitionedTable(spark, workspace.path("live_export_shares")).current().progress
        == 3
    )
    assert_matches_sql(sink.read(), streams_sql.STREAM_EXPORT_SHARES, odd_release)


def test_missing_column_raises_before_stream_starts(spark, odd_release):
    with pytest.raises(SchemaError, match="revision_id is missing"):
        Release(spark, flow_revisions=f"{odd_release}/flows.parquet").stream(
            "flow_revisions"
        )
