"""Helpers for generating rows and small DataFrames."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def explode_cases(cases: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that explodes each input row into one row per case.

    Each case maps the output column names to columns or literals.
    """
    structs = (
        F.struct(*(lit(v).alias(name) for name, v in case.items())) for case in cases
    )
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it requires no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
