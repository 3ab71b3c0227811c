"""Profile delivered files and audit the ingestion outcome of every line and field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from claimsieve.functions.csv_text import null_if_missing
from claimsieve.functions.money import total_paid
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import snapshot
from claimsieve.schemas import CLAIM, CLAIMS_RAW, PAYMENT
from claimsieve.sources.deliveries import (
    ACCEPTED,
    AMOUNT_COLUMNS,
    EMPTY,
    HEADER,
    INTEGER_COLUMNS,
    Deliveries,
    extract_fields,
    parse_header_names,
    is_rejected,
    open_deliveries,
    extract_typed_value,
    with_raw_columns,
)
from claimsieve.sources.folders import find_sources, source_format
from claimsieve.sources.mixed import open_sources

_CONVERSION_OUTCOMES = ("n_absent", "n_missing", "n_converted", "n_junk")


def profile_headers(deliveries: Deliveries) -> DataFrame:
    """List each file's columns with status (expected/missing/extra), position and row count."""
    is_header = col("is_header")
    text = col("line_text")
    # Group header lines separately so that one scan yields both the headers and the row counts.
    header = when(is_header, struct("line_no", "line_text")).alias("header")
    counts = deliveries.lines.groupBy("file_name", header).agg(
        count_if(~is_header & (text != "")).alias("row_count")
    )
    files = counts.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"), F.min("header").alias("header")
    )
    name = col("column_name")
    position = nullif(array_position("names", name), lit(0)).cast("int")
    status = (
        when(position.isNull(), "missing")
        .when(name.isin(CLAIMS_RAW.names), "expected")
        .otherwise("extra")
    )
    return (
        files.withColumn("names", parse_header_names(col("header.line_text")))
        .withColumn("column_name", explode(array_union("names", lit(CLAIMS_RAW.names))))
        .withColumns({"status": status, "header_position": position})
        .select("file_name", "column_name", "status", "header_position", "row_count")
    )


def profile_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run ``profile_headers`` on a directory's CSV files; raise if there are none."""
    with open_deliveries(spark, input_dir) as deliveries:
        return snapshot(profile_headers(deliveries))


def audit_lines(deliveries: Deliveries) -> DataFrame:
    """Count each file's empty, rejected and loaded non-header lines, and sum loaded payments."""
    outcome = col("outcome")
    is_loaded = outcome == ACCEPTED
    is_short = size("fields") < col("layout.n_columns")
    lines = deliveries.classified().withColumns(
        {name: extract_typed_value(name) for name in (CLAIM, PAYMENT)}
    )
    return lines.groupBy("file_name").agg(
        count_if(outcome != HEADER).alias("n_lines"),
        count_if(outcome == EMPTY).alias("n_empty"),
        count_if(is_rejected()).alias("n_rejected"),
        count_if(is_loaded).alias("n_loaded"),
        count_if(is_loaded & is_short).alias("n_short"),
        count_if(is_loaded & col(CLAIM).isNull()).alias("n_without_id"),
        total_paid(is_loaded).alias("total_paid"),
    )


def audit_conversions(deliveries: Deliveries) -> DataFrame:
    """Count the absent, missing, converted and unparseable values in each numeric column."""
    columns = INTEGER_COLUMNS + AMOUNT_COLUMNS
    raw_values = concat(extract_fields("integers"), extract_fields("amounts"))
    accepted = deliveries.accepted().withColumn("delivered", raw_values)
    records = with_raw_columns(accepted, "delivered")
    is_converted = array(*(col(name).isNotNull() for name in columns)).alias("loaded")
    fields = records.select("delivered", is_converted).select(
        "loaded", posexplode("delivered")
    )
    text, col_index = col("col"), col("pos")
    outcome = (
        when(text.isNull(), "n_absent")
        .when(col("loaded")[col_index], "n_converted")
        .when(null_if_missing(text).isNull(), "n_missing")
        .otherwise("n_junk")
    )
    positions = records.sparkSession.range(len(columns), numPartitions=1).toDF("pos")
    return (
        fields.select(col_index, outcome.alias("fate"))
        .unionByName(positions, allowMissingColumns=True)
        .groupBy(col_index)
        .agg(
            *(
                count_if(col("fate") == name).alias(name)
                for name in _CONVERSION_OUTCOMES
            )
        )
        .select(lit(columns)[col_index].alias("column_name"), *_CONVERSION_OUTCOMES)
    )


def summarise_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count, distinct claim id count and total paid per CSV or Parquet source."""
    names = find_sources(spark, input_dir).entries
    sources = create_literal_df(
        spark,
        [(n, source_format(n)) for n in names],
        "source_name string, source_format string",
    )
    with open_sources(spark, input_dir) as df:
        totals = df.groupBy("source_name").agg(
            count("*").alias("n_rows"),
            count_distinct(CLAIM).alias("n_claim_ids"),
            total_paid().alias("total_paid"),
        )
        return snapshot(sources.join(totals, "source_name", "left").fillna(0))
