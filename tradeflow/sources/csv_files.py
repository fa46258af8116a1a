"""CSV I/O in the dialect of statistics packages: header row, ``NA`` for null and doubled quotes."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_CSV_OPTIONS = {"header": True, "nullValue": "NA", "escape": '"'}

# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
_RECORDS_PER_FILE = 2_000_000

# Header-to-column mapping for manually maintained files. Spark names a blank first header _c0.
_HEADER_ALIASES = {"c0": "x", "order": "taxon_order", "class": "taxon_class"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame to a folder of CSV files. An unescaped ``NA`` always means null.

    The string ``NA``, with zero or more leading backslashes, is escaped with one more backslash.
    All other strings are written unchanged.
    """
    _transform_null_like_strings(
        df, lambda column: rf"concat('\\', {column})"
    ).write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(
        path, mode
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output losslessly, failing on mismatched headers or malformed rows."""
    escaped_df = spark.read.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path, schema)
    return _transform_null_like_strings(
        escaped_df, lambda column: f"substring({column}, 2)"
    )


def read_external_csv(
    spark: SparkSession, path: str, known_schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read an external CSV file whose column order and header spelling may vary.

    Headers are normalized to snake_case. Columns in ``known_schema`` use their declared type and
    the rest are read as strings. Disable ``multiline`` to let Spark split large files across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    types = {field.name: field.dataType for field in known_schema}
    names = [column_name(header) for header in reader.csv(path).columns]
    return reader.csv(
        path, StructType([StructField(n, types.get(n, StringType())) for n in names])
    )


def column_name(header: str) -> str:
    """Normalize a CSV header to snake_case and resolve known aliases."""
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    return _HEADER_ALIASES.get(name, name)


def _transform_null_like_strings(
    df: DataFrame, transform: Callable[[str], str]
) -> DataFrame:
    """Apply a SQL expression to strings that match the null marker or an escaped form of it."""

    def build_select_expr(field: StructField) -> str:
        quoted_name = "`{}`".format(field.name.replace("`", "``"))
        if field.dataType != StringType():
            return quoted_name
        is_null_like = rf"endswith({quoted_name}, 'NA') AND trim(LEADING '\\' FROM {quoted_name}) = 'NA'"
        return f"if({is_null_like}, {transform(quoted_name)}, {quoted_name}) AS {quoted_name}"

    return df.selectExpr(*map(build_select_expr, df.schema))
