import math
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, create_df
from tradeflow import schemas
from tradeflow.operators.quality import profile_table
from tradeflow.runtime.scratch import scratch_path
from tradeflow.schemas import SchemaError
from tradeflow.sources.csv_files import read_csv, write_csv
from tradeflow.sources.release import Release

# Synthetic text built from characters that CSV readers often corrupt.
EDGE_CASE_TEXT = st.none() | st.text(' ,"\\\n\r\t#NAé魚 ', max_size=6)
NULLABLE_FLOAT = st.none() | st.floats(allow_nan=False)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, NULLABLE_FLOAT, EDGE_CASE_TEXT),
        min_size=60,
        max_size=60,
    )
)
@example(
    [
        ("first", None, "last"),
        (None, None, None),
        ("", 5e-324, ""),
        ("NA", -0.0, "x" * 50_000),
    ]
)
@example(
    [("a\r\nb", 1.0, "\r"), ("\r", 1.0, "a\r"), ('""', 1.0, '"'), (" ", 1.0, " NA")]
)
@example([("\\NA", 1.0, "\\\\NA"), ("NA\n", 1.0, "NA\\"), ("DNA", None, "NA")])
def test_csv_round_trip_preserves_values(spark, rows):
    df = create_df(spark, "first string, number double, last string", rows)
    path = scratch_path(spark, "csv")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), rows, tolerance=0)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(
        create_df(spark, "code string, name string", [("a", "b")]),
        str(tmp_path / "csv"),
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "csv"), schemas.COUNTRIES).collect()


def test_manually_maintained_files_allow_custom_headers(spark, tmp_path):
    (tmp_path / "risk_status.csv").write_text(
        '"","species","status"\r\n"1","Raja alba",NA\r\n'
    )
    (tmp_path / "list.csv").write_text(
        "Class,Other name,species_binomial,Genus,Family,Order,Superorder\n"
        'C,"two\nlines",Raja alba,G,F,O,NA\n'
    )
    release = Release(spark, str(tmp_path), taxonomy=str(tmp_path / "list.csv"))
    assert_same_rows(release["risk_status"], [(1, "Raja alba", None)])
    assert_same_rows(release["taxonomy"], [("Raja alba", "G", "F", "O", None, "C")])


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    path = str(tmp_path / "landings.parquet")
    create_df(spark, schemas.LANDINGS, []).write.parquet(path)
    Release(spark, landings=path).check("landings")
    create_df(spark, "country string, landings string", []).write.parquet(
        path, "overwrite"
    )
    with pytest.raises(
        SchemaError, match="species is missing; column landings is string, not double"
    ):
        Release(spark, landings=path).check("landings")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table flows"):
        Release(spark, str(tmp_path)).check("flows")


def test_read_widens_numeric_types_and_converts_nan_to_null(spark, tmp_path):
    rows = [(math.nan, "s", "A", 1), (0.5, "s", "A", 1)]
    raw_df = create_df(
        spark, "landings float, species string, country string, extra int", rows
    )
    raw_df.write.parquet(str(tmp_path / "landings.parquet"))
    assert_same_rows(
        Release(spark, str(tmp_path))["landings"], [("A", "s", None), ("A", "s", 0.5)]
    )


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_table_with_invalid_schema_can_be_profiled(spark, tmp_path):
    raw_df = create_df(
        spark,
        "`a.b` string, landings double",
        [("", math.nan), ("NA", None), (None, 1.0)],
    )
    raw_df.write.parquet(str(tmp_path / "landings.parquet"))
    profile_df = profile_table(Release(spark, str(tmp_path)).stored("landings"))
    assert_same_rows(
        profile_df, [("a.b", 1, "string", 3, 1), ("landings", 2, "double", 3, 2)]
    )
