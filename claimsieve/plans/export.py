"""Export published tables to a SQL database, for tools that cannot read Parquet."""

from collections.abc import Sequence

from claimsieve.plans.dashboard import DASHBOARD_TABLES
from claimsieve.sources.database import Database
from claimsieve.sources.warehouse import Warehouse


def export_tables(
    warehouse: Warehouse, database: Database, names: Sequence[str]
) -> dict[str, int]:
    """Overwrite the named database tables from the warehouse and return their row counts.

    Raises before writing to the database if any table is unpublished, or if the requested
    dashboard tables come from different runs.
    """
    tables = {name: warehouse[name].read() for name in names}
    tables |= warehouse.read_together(
        [name for name in names if name in DASHBOARD_TABLES]
    )
    row_counts = {name: df.count() for name, df in tables.items()}
    for name, df in tables.items():
        database.replace(name, df, row_counts[name])
    return row_counts
