"""Readers for the input tables of a release, with schema validation on read."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tradeflow.runtime import files
from tradeflow.schemas import INPUT_TABLES, conform_to_schema, require_columns
from tradeflow.sources.csv_files import read_external_csv

_CSV_SUFFIXES = (".csv", ".csv.gz")

# Small, manually maintained tables whose CSV fields may span multiple lines.
_MANUALLY_MAINTAINED_TABLES = ("taxa", "taxonomy", "risk_status", "countries")


class Release:
    """A set of input tables, each stored as Parquet or as CSV with a header row.

    Each table is read from ``<name>.parquet`` or ``<name>.csv`` (a file or a directory) under
    ``folder``. Pass a table name as a keyword argument to override its location.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ) -> None:
        if unknown_tables := locations.keys() - INPUT_TABLES.keys():
            raise ValueError(f"not input tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._folder = None if folder is None else str(folder).rstrip("/")
        self._locations = {
            name: str(path).rstrip("/") for name, path in locations.items()
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Validate a table and return it conformed to its declared schema."""
        self.check(name)
        return conform_to_schema(self.stored(name), INPUT_TABLES[name])

    def with_all_columns(self, name: str) -> DataFrame:
        """Validate a table and return its declared columns followed by any extra columns."""
        self.check(name)
        return conform_to_schema(
            self.stored(name), INPUT_TABLES[name], keep_others=True
        )

    def stored(self, name: str) -> DataFrame:
        """Return the raw table without validation. Its files are listed once per instance."""
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` if any named table is incompatible with its declared schema."""
        for name in names:
            require_columns(self.stored(name).schema, INPUT_TABLES[name], name)

    def location(self, name: str) -> str:
        """Resolve the storage path of a table."""
        if name in self._locations:
            candidate_paths = [self._locations[name]]
        elif self._folder is not None:
            base_path = f"{self._folder}/{name}"
            candidate_paths = [
                base_path + suffix for suffix in (".parquet", *_CSV_SUFFIXES)
            ]
        else:
            raise FileNotFoundError(f"no location was given for table {name}")
        for path in candidate_paths:
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"table {name} is not at {' or '.join(candidate_paths)}"
        )

    def stamp(self, names: Sequence[str], *settings: object) -> str:
        """Return a fingerprint that changes when the named tables' files or the settings change."""
        signatures = [
            files.signature(self.spark, self.location(name)) for name in names
        ]
        return hashlib.sha256(repr((signatures, settings)).encode()).hexdigest()

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a Parquet table as a file stream. The source directory may initially be empty."""
        path = self.location(name)
        schema = INPUT_TABLES[name]
        if files.has_data(self.spark, path):
            self.check(name)
            schema = self.stored(name).schema
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so use a glob matching only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return conform_to_schema(reader.parquet(path), INPUT_TABLES[name])

    def _read(self, name: str) -> DataFrame:
        path = self.location(name)
        if path.endswith(_CSV_SUFFIXES):
            return read_external_csv(
                self.spark,
                path,
                INPUT_TABLES[name],
                name in _MANUALLY_MAINTAINED_TABLES,
            )
        if files.is_file(self.spark, path):
            schema = _read_cached_file_schema(
                self.spark, path, files.signature(self.spark, path)
            )
        else:
            schema = _read_parquet_schema(self.spark, path)
        return self.spark.read.schema(schema).parquet(path)


@lru_cache(maxsize=256)
def _read_cached_file_schema(
    spark: SparkSession, path: str, signature: str
) -> StructType:
    """Read a file's schema, cached by signature because reading the footer triggers a Spark job."""
    return _read_parquet_schema(spark, path)


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Read the Parquet schema, treating timezone-naive timestamps as UTC."""
    schema = StructType()
    for field in spark.read.parquet(path).schema:
        is_timestamp_ntz = isinstance(field.dataType, TimestampNTZType)
        schema.add(field.name, TimestampType() if is_timestamp_ntz else field.dataType)
    return schema
