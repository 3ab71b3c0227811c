"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    min_by,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from claimsieve.operators.ordered import scan, sum_preceding
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.sizes import is_shuffle_free


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(null_to_empty(text), r"\s"), "")


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, which stays exact beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def row_key(*content_columns: str) -> Column:
    """Build a non-null key whose content hash distinguishes null or duplicate ``doc_id`` values."""
    return concat_ws(":", "doc_id", xxhash64(*content_columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct is wrapped in a generator to stop Catalyst from inlining it into downstream filters.
    """
    temp_column = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_column, explode(array(struct_expr)))
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in field_names}
    ).drop(temp_column)


def deduplicate_by_keys(df: DataFrame, *keys: Column) -> DataFrame:
    """Keep one row per value of ``keys``, chosen deterministically regardless of input order."""
    key_names = [f"key_{i}" for i in range(len(keys))]
    keyed = df.select(*keys, struct("*")).toDF(*key_names, "row")
    hashed = keyed.withColumn("lot", xxhash64(col("row").cast("string")))
    return (
        hashed.groupBy(key_names).agg(min_by("row", "lot").alias("row")).select("row.*")
    )


def sort_deterministically(df: DataFrame) -> DataFrame:
    """Keep row order stable across task retries by snapshotting ``df`` unless it is shuffle-free."""
    return df if is_shuffle_free(df) else snapshot(df)


def with_duplicate_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``copy`` column with the zero-based row number within each group of ``keys``."""
    return scan(df, keys, keys, copy=sum_preceding(lit(1)))
