"""Key checks. Spark does not enforce primary keys, so jobs validate them before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from claimsieve.errors import DataQualityError
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that are null or duplicated."""
    counts = df.groupBy(key).count()
    return counts.filter(col(key).isNull() | (col("count") > 1)).select(key)


def require_primary_key(df: DataFrame, key: str, label: str) -> None:
    """Raise ``DataQualityError`` unless ``key`` is unique and non-null."""
    invalid_keys = find_invalid_keys(df, key)
    if not invalid_keys.isEmpty():
        n_invalid, example = invalid_keys.agg(count("*"), F.min(key)).first()
        raise DataQualityError(
            f"{label}: {n_invalid} values of {key} are null or repeated, such as {example}"
        )


def describe_key_violations(df: DataFrame, key: str = CLAIM) -> DataFrame:
    """Return the row count, distinct version count and violation type for each invalid key."""
    invalid_df = attach(
        df, find_invalid_keys(df, key), [key], "left_semi", null_safe=True
    )
    versions = invalid_df.groupBy(*df.columns).count()
    violation = (
        when(col(key).isNull(), "null_key")
        .when(col("n_versions") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        versions.groupBy(key)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .withColumn("violation", violation)
    )
