"""Min-max scaling and weighted scores."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, try_divide


def min_max_scale(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Scale ``value`` from [low, high] to [0, 1]; return null if the bounds are equal or null."""
    low = lit(low).cast("double")
    high = lit(high).cast("double")
    return try_divide(value - low, high - low)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_half_up(score: Column, decimals: int) -> Column:
    """Round a score half up, avoiding the decimal string conversion that ``round`` performs."""
    scale = 10.0**decimals
    return floor(score * scale + 0.5) / scale


def weighted_sum(columns: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns, treating nulls as 0."""
    return reduce(add, (or_zero(c) * w for c, w in zip(columns, weights, strict=True)))
