"""Queries that expose each claim ingestion step, for tracing how a value was loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from claimsieve.functions.csv_text import null_if_missing
from claimsieve.schemas import CLAIMS_RAW
from claimsieve.sources.deliveries import (
    AMOUNT_COLUMNS,
    INTEGER_COLUMNS,
    COLUMN_KINDS,
    extract_fields,
    parse_header_names,
)
from claimsieve.sources.mixed import conform_to_raw
from claimsieve.sources.tables import locate_table, read_deliveries


def source_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each delivered file before loading it.

    Returns the first five accepted records per file, with their line numbers and the values that
    would be stored.
    """
    return read_deliveries(spark, data_dir).preview()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field of each accepted record as a string, with missing-value markers as null."""
    accepted_df = read_deliveries(spark, data_dir).accepted()
    return accepted_df.select("file_name", "line_no", posexplode("fields")).select(
        "file_name",
        "line_no",
        (col("pos") + 1).alias("header_position"),
        null_if_missing(col("col")).alias("field_text"),
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header names, normalized for column matching."""
    headers_df = read_deliveries(spark, data_dir).lines.filter("is_header")
    return headers_df.select(
        "file_name", posexplode(parse_header_names(col("line_text")))
    ).select(
        "file_name",
        (col("pos") + 1).alias("header_position"),
        col("col").alias("column_name"),
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records in raw schema column order, before type conversion."""
    accepted_df = read_deliveries(spark, data_dir).accepted()
    extracted_df = accepted_df.withColumns(
        {kind: extract_fields(kind) for kind in COLUMN_KINDS}
    )
    fields = {
        name: col(kind)[i]
        for kind, (names, _) in COLUMN_KINDS.items()
        for i, name in enumerate(names)
    }
    return extracted_df.withColumns(fields).select(
        "file_name", "line_no", *CLAIMS_RAW.names
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed integer columns of the accepted records."""
    return loaded_records(spark, data_dir).select(
        "file_name", "line_no", *INTEGER_COLUMNS
    )


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed monetary columns of the accepted records."""
    return loaded_records(spark, data_dir).select(
        "file_name", "line_no", *AMOUNT_COLUMNS
    )


def loaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records in the raw schema, with file names and line numbers."""
    return read_deliveries(spark, data_dir).records()


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim history as Parquet with an unknown schema and conform it to the raw schema."""
    source = locate_table(spark, data_dir, "claims_raw")
    return conform_to_raw(
        spark.read.parquet(source) if isinstance(source, str) else source.read()
    )
