import duckdb
import pytest

from tests.support import assert_same_rows
from tradeflow.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, small_release, name):
    result_df = getattr(queries, name)(spark, small_release)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small_release}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
