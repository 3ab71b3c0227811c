"""Resolve the output warehouse for a query."""

from pyspark.sql import SparkSession

from claimsieve.operators.scratch import scratch_path
from claimsieve.sources.warehouse import Warehouse


def get_output_warehouse(
    spark: SparkSession, output_dir: str | None = None
) -> Warehouse:
    """Return the warehouse at ``output_dir``, or a new temporary one scoped to the application."""
    return Warehouse(spark, output_dir or scratch_path(spark, "warehouse"))
