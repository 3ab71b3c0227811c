"""Compute exact table-wide percentiles as scalars, for use as downstream thresholds."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, width_bucket

from claimsieve.operators.scratch import materialise_if_needed, snapshot
from claimsieve.operators.sizes import is_small

_HISTOGRAM_CELLS = 8192


class _ValueRange(NamedTuple):
    """An inclusive range of a column from ``low`` to ``high``, with the count of values below it."""

    column: str
    low: float
    high: float
    n_below: int

    def holds_row(self) -> Column:
        return col(self.column).between(self.low, self.high)


def compute_table_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[Decimal]
) -> dict[str, list[float | None]]:
    """Return table-wide percentiles of score columns; all None for a column without values.

    This avoids a sort and scans a large table twice. The first scan builds a fixed-size histogram
    to locate the bin containing each target rank. The second materialises the rows in those bins,
    and finer histograms of these rows narrow each bin down to a single value. The first histogram
    assumes values from 0 to 1; other finite values are supported but take longer.
    """
    df = materialise_if_needed(df.select(*columns))
    histograms = _build_histograms(
        df, [_ValueRange(column, -math.inf, math.inf, 0) for column in columns]
    )
    positions, ranges = {}, {}
    for full_range, histogram in histograms.items():
        last_rank = sum(count for _, _, count in histogram) - 1
        positions[full_range.column] = [
            percentile * last_rank for percentile in percentiles
        ]
        for position in positions[full_range.column]:
            for rank in (math.floor(position), math.ceil(position)):
                ranges[full_range.column, rank] = _find_bin_for_rank(
                    rank, full_range, histogram
                )
    values = _find_values_at_ranks(df, ranges)

    def interpolate(column: str, position: Decimal) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    results = {
        column: [interpolate(column, p) for p in targets]
        for column, targets in positions.items()
    }
    return {
        column: results.get(column, [None] * len(percentiles)) for column in columns
    }


def _find_values_at_ranks(
    df: DataFrame, ranges: dict[tuple[str, int], _ValueRange]
) -> dict[tuple[str, int], float]:
    """Return the value for each (column, rank) by narrowing a range known to contain it."""
    while unresolved := {
        bounds for bounds in ranges.values() if bounds.low < bounds.high
    }:
        if not is_small(df):
            df = snapshot(
                df.filter(reduce(or_, (bounds.holds_row() for bounds in unresolved)))
            )
        histograms = _build_histograms(df, unresolved)
        ranges = ranges | {
            (column, rank): _find_bin_for_rank(rank, bounds, histograms[bounds])
            for (column, rank), bounds in ranges.items()
            if bounds in unresolved
        }
    return {key: bounds.low for key, bounds in ranges.items()}


def _build_histograms(
    df: DataFrame, ranges: Iterable[_ValueRange]
) -> dict[_ValueRange, list[tuple]]:
    """Map each non-empty range to the (min, max, count) of its non-empty bins, ascending."""
    ranges = sorted(ranges)
    entries = inline(array(*(_bin_entry(bounds, i) for i, bounds in enumerate(ranges))))
    bins = (
        df.select(entries)
        .filter(col("cell").isNotNull())
        .groupBy("span_no", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    histograms = defaultdict(list)
    for range_idx, _, *bin_stats in sorted(bins.collect()):
        histograms[ranges[range_idx]].append(tuple(bin_stats))
    return histograms


def _bin_entry(bounds: _ValueRange, range_idx: int) -> Column:
    value = col(bounds.column)
    start, end = (bounds.low, bounds.high) if math.isfinite(bounds.low) else (0.0, 1.0)
    bin_idx = width_bucket(value, lit(start), lit(end), _HISTOGRAM_CELLS)
    return struct(
        lit(range_idx).alias("span_no"),
        when(bounds.holds_row(), bin_idx).alias("cell"),
        value.alias("value"),
    )


def _find_bin_for_rank(
    rank: int, bounds: _ValueRange, histogram: list[tuple]
) -> _ValueRange:
    n_below = bounds.n_below
    for low, high, count in histogram:
        if rank < n_below + count:
            return _ValueRange(bounds.column, low, high, n_below)
        n_below += count
    raise ValueError(
        f"No value of {bounds.column} has rank {rank}; percentiles lie from 0 to 1"
    )
