"""Readers for the four input tables in a data directory.

Each table is a Parquet file or directory named ``<table>.parquet``. The data directory may also be
a warehouse, in which case a published table of the same name takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsieve.errors import MissingInputError
from claimsieve.schemas import CLAIM_FEED, CLAIM_FILE_LINES, CLAIM_REVIEWS, CLAIMS_RAW
from claimsieve.sources.deliveries import Deliveries, deliveries_from_table
from claimsieve.sources.versioned import Table
from claimsieve.sources.warehouse import Warehouse


def locate_table(spark: SparkSession, data_dir: str, table_name: str) -> Table | str:
    """Return the published table, falling back to the plain Parquet path. Raise if neither exists."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse[table_name].current() is not None:
        return warehouse[table_name]
    parquet_location = warehouse.location / f"{table_name}.parquet"
    if not parquet_location.exists():
        raise MissingInputError(f"{data_dir} has no table {table_name}")
    return parquet_location.path


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed claim history, without enforcing keys or cleaning it."""
    return _read(spark, data_dir, "claims_raw", CLAIMS_RAW)


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of CSV deliveries, with one row per line."""
    return _read(spark, data_dir, "claim_file_lines", CLAIM_FILE_LINES)


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Reconstruct the CSV deliveries from ``claim_file_lines``."""
    return deliveries_from_table(read_file_lines(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages that submit, replace or void a claim."""
    return _read(spark, data_dir, "claim_feed", CLAIM_FEED)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the verdicts of manual claim reviews."""
    return _read(spark, data_dir, "claim_reviews", CLAIM_REVIEWS)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    source = locate_table(spark, data_dir, table_name)
    if isinstance(source, Table):
        return source.read().select(*schema.names)
    return spark.read.schema(schema).parquet(source)
