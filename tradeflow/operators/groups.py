"""Run NumPy code on many small groups in parallel using ``applyInPandas``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradeflow.runtime.shipping import ship_package
from tradeflow.runtime.sizing import repartition_for_parallelism


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, returning ``group_keys`` followed by the ``schema`` columns."""
    ship_package(df.sparkSession)
    keys = list(group_keys)

    def apply_to_group(key_values: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf.drop(columns=keys)).assign(
            **dict(zip(keys, key_values, strict=True))
        )

    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    )
    return (
        repartition_for_parallelism(df, *keys)
        .groupBy(*keys)
        .applyInPandas(apply_to_group, output_schema)
    )
