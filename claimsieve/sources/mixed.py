"""Read directories of mixed CSV and Parquet claim sources and conform them to the raw schema."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from claimsieve.functions.numbers import to_amount, to_integer
from claimsieve.schemas import CLAIMS_RAW
from claimsieve.sources.deliveries import open_deliveries
from claimsieve.sources.folders import SourceFolder, find_sources, source_name


def conform_to_raw(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Conform a typed DataFrame to the 43-column raw schema, using the rules for CSV deliveries.

    Names are matched case-insensitively, using the first match. Missing columns and values that
    cannot be cast become null. Unknown columns are dropped, and ``extra_columns`` are appended.
    """
    source_names = [name.lower() for name in df.columns]
    source_types = [field.dataType for field in df.schema]
    columns = []
    for field in CLAIMS_RAW:
        column = lit(None)
        if field.name in source_names:
            index = source_names.index(field.name)
            column = _convert_column(
                col(f"_{index}"), source_types[index], field.dataType
            )
        columns.append(column.try_cast(field.dataType).alias(field.name))
    return df.toDF(*(f"_{index}" for index in range(len(source_names)))).select(
        *columns, *extra_columns
    )


def _convert_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    text = column.cast("string")
    if isinstance(target_type, StringType):
        return replace(text, lit("-")) if isinstance(source_type, DateType) else text
    return to_amount(text) if isinstance(target_type, DecimalType) else to_integer(text)


@contextmanager
def open_sources(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Read all sources in ``folder`` by file extension and yield ``source_name`` plus the raw columns.

    Write or snapshot any derived DataFrames before leaving the ``with`` block.
    """
    sources = find_sources(spark, folder)
    file_name = source_name(col("_metadata.file_path"), sources.location).alias(
        "file_name"
    )
    dfs = [
        conform_to_raw(spark.read.parquet(*paths), file_name)
        for paths in _group_paths_by_schema(sources)
    ]
    with ExitStack() as stack:
        if sources.of_format("csv"):
            deliveries = stack.enter_context(open_deliveries(spark, folder))
            dfs.append(deliveries.records().drop("line_no"))
        combined_df = reduce(DataFrame.unionByName, dfs)
        yield combined_df.select(
            col("file_name").alias("source_name"), *CLAIMS_RAW.names
        )


def _group_paths_by_schema(sources: SourceFolder) -> list[list[str]]:
    """Group Parquet files by schema so they can share a scan. Each directory gets its own group."""
    groups = defaultdict(list)
    for name in sources.of_format("parquet"):
        path = sources.path(name)
        is_folder = (sources.location / sources.entries[name]).is_folder()
        group_key = (
            path
            if is_folder
            else sources.location.spark.read.parquet(path).schema.json()
        )
        groups[group_key].append(path)
    return list(groups.values())
