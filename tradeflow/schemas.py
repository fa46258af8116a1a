"""Table schemas required by the jobs, and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


FLOWS = StructType(
    _fields(
        year=_INT,
        hs_version=_TEXT,
        end_use=_TEXT,
        source_country_iso3c=_TEXT,
        exporter_iso3c=_TEXT,
        consumer_iso3c=_TEXT,
        consumption_source=_TEXT,
        sciname=_TEXT,
        sciname_hs_modified=_TEXT,
        consumption_live_t=_DOUBLE,
        consumption_percap_live_kg=_DOUBLE,
    )
)
FLOW_REVISIONS = StructType(
    _fields(
        revision_id=_LONG,
        revised_at=TimestampType(),
        received_at=TimestampType(),
        change_type=_TEXT,
    )
    + FLOWS.fields
)
FLOW_CSV_LINES = StructType(
    _fields(line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT)
)
LANDINGS = StructType(_fields(country=_TEXT, species=_TEXT, landings=_DOUBLE))
PRODUCTION = StructType(
    _fields(
        country_iso3c=_TEXT,
        sciname=_TEXT,
        year=_INT,
        habitat=_TEXT,
        prod_method=_TEXT,
        live_weight_t=_DOUBLE,
    )
)
TAXA = StructType(
    _fields(
        sciname=_TEXT,
        common_name=_TEXT,
        genus=_TEXT,
        taxon_order=_TEXT,
        superclass=_TEXT,
    )
)
TAXONOMY = StructType(
    _fields(
        species_binomial=_TEXT,
        genus=_TEXT,
        family=_TEXT,
        taxon_order=_TEXT,
        superorder=_TEXT,
        taxon_class=_TEXT,
    )
)
RISK_STATUS = StructType(_fields(x=_LONG, species=_TEXT, status=_TEXT))
COUNTRIES = StructType(_fields(iso3c=_TEXT, country_name=_TEXT))
RESOLVED = StructType(
    _fields(
        source_country_iso3c=_TEXT,
        exporter_iso3c=_TEXT,
        consumer_iso3c=_TEXT,
        consumption_source=_TEXT,
        sciname=_TEXT,
        consumption_live_t=_DOUBLE,
        data_source=_TEXT,
    )
)

INPUT_TABLES = {
    "flows": FLOWS,
    "flow_revisions": FLOW_REVISIONS,
    "flow_csv_lines": FLOW_CSV_LINES,
    "landings": LANDINGS,
    "production": PRODUCTION,
    "taxa": TAXA,
    "taxonomy": TAXONOMY,
    "risk_status": RISK_STATUS,
    "countries": COUNTRIES,
}


def require_columns(
    actual_schema: StructType, required_schema: StructType, table_name: str
) -> None:
    """Validate a schema, raising a :class:`SchemaError` listing all missing or mistyped columns."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in required_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_others: bool = False
) -> DataFrame:
    """Select the schema's columns in order, cast them to its types and convert NaN to null."""
    select_exprs = []
    for field in schema:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if field.dataType == _DOUBLE:
            expr = f"nanvl({expr}, NULL)"
        select_exprs.append(f"{expr} AS {field.name}")
    if keep_others:
        select_exprs += [f"`{name}`" for name in df.columns if name not in schema.names]
    return df.selectExpr(*select_exprs)


def _is_compatible_type(actual_type: DataType, required_type: DataType) -> bool:
    if isinstance(required_type, IntegralType):
        return isinstance(actual_type, IntegralType)
    if isinstance(required_type, DoubleType):
        return isinstance(actual_type, NumericType)
    return actual_type == required_type
