"""Incremental updates to stored monthly summary tables."""

from pyspark.sql import DataFrame

from claimsieve.operators.scratch import materialise_if_needed, scratch_scope
from claimsieve.operators.skew import attach
from claimsieve.sources.versioned import Table

MONTH = "claim_month"


def overwrite_months(table: Table, summaries: DataFrame) -> None:
    """Overwrite the months present in ``summaries``, preserving all other months."""
    with scratch_scope(summaries.sparkSession):
        if table.current() is not None:
            summaries = materialise_if_needed(summaries)
            updated_months = summaries.select(MONTH).distinct()
            unchanged_rows = attach(
                table.read(), updated_months, [MONTH], "left_anti", null_safe=True
            )
            summaries = summaries.unionByName(unchanged_rows)
        table.replace(summaries)
