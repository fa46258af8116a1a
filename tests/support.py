"""Shared test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import datetime
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeflow.schemas import INPUT_TABLES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def make_flow(
    source: str | None = "AAA",
    name: str | None = "g1 a",
    tonnes: float | None = 1.0,
    *,
    year: int | None = 2015,
    edition: str | None = "HS12",
    end_use: str | None = "direct human consumption",
    exporter: str | None = "AAA",
    consumer: str | None = "CCC",
    channel: str | None = "foreign step 1",
    customs_name: str | None = None,
    kg: float | None = 0.5,
) -> tuple:
    """Build a synthetic flow row whose default values pass the extract filters."""
    tonnes = None if tonnes is None else float(tonnes)
    dimensions = (year, edition, end_use, source, exporter, consumer, channel, name)
    return (*dimensions, customs_name or name, tonnes, kg)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_release(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables as a Parquet release. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating its pushed filter and column lists."""
    with (
        session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
        ),
        redirect_stdout(io.StringIO()) as output,
    ):
        df.explain()
    return output.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the release."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples, converting Spark's local-time timestamps to UTC."""
    if not isinstance(data, DataFrame):
        return [tuple(row) for row in data]
    return [tuple(map(_to_utc, row)) for row in data.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert rows match in any order, counting duplicates. Floats use a relative tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        matches = (
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert all(matches), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that the result's schema and rows match a DuckDB query over the same release."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        columns = list(zip(expected.columns, types, strict=True))
        assert result.dtypes == columns, f"got {result.dtypes}, expected {columns}"
        assert_same_rows(result, expected.fetchall())


def _to_utc(value: object) -> object:
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    return non_numeric, [
        float(f"{value:.7g}") for value in row if isinstance(value, float | int)
    ]


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return a == b
