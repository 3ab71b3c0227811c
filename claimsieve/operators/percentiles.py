"""Exact percentiles per group, interpolated linearly at sorted position ``p * (n - 1)``.

Spark's built-in ``percentile`` holds every distinct value of a group in one task's memory and
computes in doubles. This module avoids both: percentiles of a decimal column are exact decimals.

A *ranked* DataFrame has two extra columns: ``n_below``, the number of values in the group that sort
before the row's value, and ``n_values``, the total number of values in the group.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    when,
)

from claimsieve.operators.ordered import group_sum, scan, sum_preceding
from claimsieve.operators.skew import Groups, join_null_safe

PercentilePoints = Mapping[str, Decimal]

# Histogram bins per factor of e. Each is 1.6% wide, so 5,000 bins cover all monetary amounts.
_BINS_PER_LOG_UNIT = 64


def compute_grouped_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    points: PercentilePoints,
    *extra_aggs: Column
) -> DataFrame:
    """Compute each group's named percentiles of non-null values, ``n_values`` and ``extra_aggs``.

    For ordinary groups, ``extra_aggs`` share a single shuffle with the percentiles. Hot groups are
    never fully sorted: a histogram locates the percentiles, and only the values in those bins are
    ranked. Null keys form their own group.
    """
    groups = Groups(df, keys)
    if groups.hot is None:
        return _percentiles_by_sorting(groups.rows, keys, value_col, points, extra_aggs)
    ordinary_df, hot_df = groups.hot.split(groups.rows)
    hot_stats_df = percentiles_from_ranks(
        _rank_near_percentiles(hot_df, keys, value_col, points), keys, value_col, points
    )
    if extra_aggs:
        hot_stats_df = join_null_safe(
            hot_stats_df, hot_df.groupBy(*keys).agg(*extra_aggs), keys, "inner"
        )
    return _percentiles_by_sorting(
        ordinary_df, keys, value_col, points, extra_aggs
    ).unionByName(hot_stats_df)


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank each group's distinct non-null values, with their frequency in ``n_copies``."""
    non_null_df = df.filter(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*keys, value_col).agg(count("*").alias("n_copies"))
    return scan(
        counts_df,
        keys,
        [value_col],
        n_below=sum_preceding("n_copies"),
        n_values=group_sum("n_copies"),
    )


def percentiles_from_ranks(
    ranked_df: DataFrame, keys: Sequence[str], value_col: str, points: PercentilePoints
) -> DataFrame:
    """Compute percentiles over the lowest ``n_values`` values per group of a ranked DataFrame."""
    percentiles = (
        _interpolate_percentile(value_col, point).alias(name)
        for name, point in points.items()
    )
    return ranked_df.groupBy(*keys).agg(
        *percentiles, F.max("n_values").alias("n_values")
    )


def _percentiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    points: PercentilePoints,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "n_below": row_number().over(ordered_window) - 1,
            "n_values": count(value_col).over(group_window),
        }
    )
    percentiles = (
        _interpolate_percentile(value_col, point).alias(name)
        for name, point in points.items()
    )
    return ranked_df.groupBy(*keys).agg(
        *percentiles, count(value_col).alias("n_values"), *extra_aggs
    )


def _rank_near_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, points: PercentilePoints
) -> DataFrame:
    """Rank the distinct values in the histogram bins on either side of each percentile.

    A group with only nulls yields a single row with a null value.
    """
    bin_index = signum(value_col) * floor(log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    binned_df = df.withColumn("_cell", bin_index.cast("int"))
    bin_keys = [*keys, "_cell"]

    group_window = Window.partitionBy(*keys)
    bin_count = col("count")
    cumulative_count = F.sum("count").over(group_window.orderBy("_cell"))
    histogram_df = binned_df.groupBy(*bin_keys).agg(count(value_col).alias("count"))
    histogram_df = histogram_df.withColumns(
        {
            "_start": cumulative_count - bin_count,
            "n_values": F.sum(bin_count).over(group_window),
        }
    )
    first_rank = col("_start")
    last_rank = col("_start") + bin_count - 1
    bin_conditions = (
        _reaches_rank(point, first_rank - 1) & ~_reaches_rank(point, last_rank + 1)
        for point in points.values()
    )
    target_bins_df = histogram_df.filter(
        reduce(or_, bin_conditions, col("n_values") == 0)
    ).drop("count")

    # Safe to broadcast: fewer hot groups than shuffle partitions, and at most three bins per point.
    candidates_df = join_null_safe(
        binned_df, broadcast(target_bins_df), bin_keys, "inner"
    )
    counts_df = candidates_df.groupBy(*target_bins_df.columns, value_col).count()
    ranked_df = scan(counts_df, bin_keys, [value_col], n_below=sum_preceding("count"))
    return ranked_df.withColumn("n_below", col("n_below") + first_rank)


def _reaches_rank(point: Decimal, rank: Column) -> Column:
    """Check whether the percentile's position is at least ``rank``, using integer arithmetic."""
    numerator, denominator = point.as_integer_ratio()
    return rank.cast("long") * denominator <= (col("n_values") - 1) * numerator


def _interpolate_percentile(value_col: str, point: Decimal) -> Column:
    rank = col("n_below")
    lower, upper = (
        F.max(when(_reaches_rank(point, r), col(value_col))) for r in (rank, rank - 1)
    )
    return lower + (upper - lower) * ((F.max("n_values") - 1) * lit(point) % 1)
