"""Running aggregates, row numbers and top-N queries that avoid sorting a large group in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import materialise_if_needed, snapshot
from claimsieve.operators.skew import Groups, attach

Order = Sequence[Column | str]
ScanFunction = Callable[..., DataFrame]

_POSITION = "_place"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` applies it to a window, ``summarise`` aggregates a slice to one value, and ``merge``
    combines the value carried over from other slices with the result within a row's own slice.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_preceding(value: Column | str) -> WindowFunction:
    """Compute the sum over all preceding rows, or 0 for the first row."""
    running_sum = _make_window_aggregate(F.sum, -1)
    return WindowFunction(
        value, lambda v, window: coalesce(running_sum(v, window), lit(0)), F.sum, add
    )


def max_preceding(value: Column | str) -> WindowFunction:
    """Compute the maximum over all preceding rows, or null for the first row."""
    return WindowFunction(value, _make_window_aggregate(F.max, -1), F.max, greatest)


def min_preceding(value: Column | str) -> WindowFunction:
    """Compute the minimum over all preceding rows, or null for the first row."""
    return WindowFunction(value, _make_window_aggregate(F.min, -1), F.min, least)


def group_sum(value: Column | str) -> WindowFunction:
    """Compute the sum over the whole group."""
    return WindowFunction(
        value,
        _make_window_aggregate(F.sum, Window.unboundedFollowing),
        F.sum,
        lambda total, _: total,
    )


def lag_row(*columns: Column | str) -> WindowFunction:
    """Get a struct of ``columns`` from the previous row, or null for the first row."""
    return WindowFunction(
        struct(*columns),
        _make_window_offset(lag),
        lambda v: max_by(v, _POSITION),
        _prefer_local,
    )


def lead_row(*columns: Column | str) -> WindowFunction:
    """Get a struct of ``columns`` from the next row, or null for the last row."""
    return WindowFunction(
        struct(*columns),
        _make_window_offset(lead),
        lambda v: min_by(v, _POSITION),
        _prefer_local,
    )


def _make_window_aggregate(aggregate: Callable, end: int) -> Callable:
    return lambda v, window: aggregate(v).over(
        window.rowsBetween(Window.unboundedPreceding, end)
    )


def _make_window_offset(offset_function: Callable) -> Callable:
    return lambda v, window: offset_function(v).over(window)


def _prefer_local(carried: Column, own: Column) -> Column:
    return coalesce(own, carried)


def scan(
    rows: DataFrame, keys: Sequence[str], order: Order, **folds: WindowFunction
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and sorted by ``order``.

    Ordinary groups use a single window. Hot groups are sorted across the cluster and split into
    slices of bounded size; each slice is evaluated independently and merged with a one-row summary
    of the other slices. Null keys form their own group.
    """
    return with_scans(rows, keys, lambda df, scan_fn: scan_fn(df, order, **folds))


def with_scans(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, ScanFunction], DataFrame],
) -> DataFrame:
    """Apply ``transform``, which may scan the same groups repeatedly but must not mix groups.

    ``transform`` is called separately for the ordinary and the hot groups, each time with the
    matching ``scan_fn(rows, order, **folds)``. Ordinary groups are shuffled only once, into
    partitions whose size is independent of the table size.
    """
    groups = Groups(rows, keys)
    ordinary_df = transform(groups.partition_ordinary(), partial(_walk_windows, keys))
    if groups.hot is None:
        return ordinary_df
    _, hot_df = groups.hot.split(groups.rows)
    return ordinary_df.unionByName(
        transform(hot_df, partial(_scan_slices, keys, groups.hot.slice_rows))
    )


def _walk_windows(
    keys: Sequence[str], rows: DataFrame, order: Order, **folds: WindowFunction
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: func.over(func.value, window) for name, func in folds.items()}
    )


def _scan_slices(
    keys: Sequence[str],
    slice_rows: int,
    rows: DataFrame,
    order: Order,
    **folds: WindowFunction,
) -> DataFrame:
    # A struct join key is never null, so the join and the window can share a single shuffle.
    slice_id = struct(
        struct(*keys).alias("keys"), expr(f"{_POSITION} div {slice_rows} AS no")
    )
    sliced_df = _with_sort_position(rows, [*keys, *order]).withColumn(_SLICE, slice_id)
    summaries_df = sliced_df.groupBy(_SLICE).agg(
        *(func.summarise(func.value).alias(name) for name, func in folds.items())
    )
    group_window = Window.partitionBy(f"{_SLICE}.keys").orderBy(f"{_SLICE}.no")
    carryover = struct(
        *(func.over(name, group_window).alias(name) for name, func in folds.items())
    )
    carryover_df = summaries_df.select(_SLICE, carryover.alias("_carried"))

    slice_window = Window.partitionBy(_SLICE).orderBy(_POSITION)
    merged_cols = {
        name: func.merge(col("_carried")[name], func.over(func.value, slice_window))
        for name, func in folds.items()
    }
    return (
        sliced_df.join(carryover_df, _SLICE)
        .withColumns(merged_cols)
        .drop(_POSITION, _SLICE, "_carried")
    )


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must have no ties.

    The table is range-sorted, and only each partition's first position and row count are collected
    to compute the offsets that make the numbering consecutive.
    """
    sorted_df = _with_sort_position(rows, order, _partition=spark_partition_id())
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min(_POSITION), count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition_id, first_position, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_position))
        next_number += n_rows
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, "_partition int, _shift long"
    )
    row_number = col(_POSITION) + col("_shift")
    return sorted_df.join(broadcast(offsets_df), "_partition").select(
        *rows.columns, row_number.alias(name)
    )


def with_global_rank(rows: DataFrame, score: Column, key: str, name: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher non-null ``score``. ``key`` must be unique."""
    rows = materialise_if_needed(rows.withColumn("_score", score))
    numbered_df = with_row_number(
        rows.select("_score", key), [desc("_score"), key], name
    )
    ranks_df = numbered_df.groupBy("_score").agg(F.min(name).alias(name))
    return attach(rows, ranks_df, ["_score"]).drop("_score")


def _with_sort_position(
    rows: DataFrame, order: Order, **extra_cols: Column
) -> DataFrame:
    """Add an id that increases with ``order``, materialised so that retries cannot change it."""
    position_cols = {_POSITION: monotonically_increasing_id(), **extra_cols}
    return snapshot(
        materialise_if_needed(rows).orderBy(*order).withColumns(position_cols)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in column ``name``.

    Spark turns the filter into a group limit that runs before the shuffle as well, so each task
    shuffles at most ``limit`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= limit)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, with map-side deduplication."""
    return top_n_per_group(
        rows, keys, [desc(column) for column in order], 1, _POSITION
    ).drop(_POSITION)
