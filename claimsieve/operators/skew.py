"""Hot key detection and skew-tolerant joins.

A group is *hot* if its row count exceeds either the average shuffle partition size or
``spark.claimsieve.taskRows``, and also exceeds ``spark.claimsieve.minHotRows``. Only the largest
groups are considered, so a table of any size has no more hot keys than there are shuffle
partitions. Treating a group as hot changes only the execution strategy, never the result.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from claimsieve.operators.scratch import materialise_if_needed, ensure_bounded_size
from claimsieve.operators.sizes import (
    fits_broadcast,
    has_at_most_rows,
    is_small,
    shuffle_partitions,
)

MIN_HOT_ROWS_SETTING = "spark.claimsieve.minHotRows"
TASK_ROWS_SETTING = "spark.claimsieve.taskRows"
_DEFAULT_MIN_HOT_ROWS = "50000"
_DEFAULT_TASK_ROWS = "250000"
# Expected number of sampled rows from the smallest hot group.
_MIN_HOT_KEY_SAMPLES = 100
# Slices are smaller than a partition, so that they still spread evenly when hash-partitioned.
_SLICES_PER_PARTITION = 8


class HotGroups(NamedTuple):
    """A predicate matching the rows of hot groups, and the number of rows per slice."""

    is_member: Column
    slice_rows: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split any DataFrame with the same key columns into its ordinary and hot rows."""
        return rows.filter(~self.is_member), rows.filter(self.is_member)


class _SkewEstimate(NamedTuple):
    """A sample-based estimate of the hot groups and the number of tasks needed for the rest."""

    hot: HotGroups | None = None
    n_tasks: int = 1


# Cached estimates for each DataFrame that is still in use, by grouping keys and settings.
_skew_estimate_cache: WeakKeyDictionary[DataFrame, dict[tuple, _SkewEstimate]] = (
    WeakKeyDictionary()
)


class Groups:
    """A DataFrame grouped by ``keys``, with lazy, cached detection of hot groups."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = materialise_if_needed(rows)
        self.keys = list(keys)

    @property
    def hot(self) -> HotGroups | None:
        """The hot groups according to a sample of the keys, or None if there are none."""
        return self._estimate().hot

    def partition_ordinary(self) -> DataFrame:
        """Return the ordinary groups' rows, repartitioned as needed for windows and aggregates by key.

        The partition count scales with the table size, so memory use per task stays bounded.
        Spark itself only coalesces such partitions, based on their compressed size.
        """
        spark = self.rows.sparkSession
        n_tasks = self._estimate().n_tasks
        parallelism = min(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        if n_tasks <= parallelism:
            return self._ordinary_rows()
        n_waves = math.ceil(n_tasks / parallelism)
        return self._ordinary_rows().repartition(n_waves * parallelism, *self.keys)

    def _estimate(self) -> _SkewEstimate:
        spark = self.rows.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS))
        task_rows = int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
        limits = (min_rows, task_rows, shuffle_partitions(spark))
        estimates = _skew_estimate_cache.setdefault(self.rows, {})
        cache_key = (*self.keys, limits)
        if cache_key not in estimates:
            estimates[cache_key] = self._sample(*limits)
        return estimates[cache_key]

    def _sample(
        self, min_rows: int, task_rows: int, n_partitions: int
    ) -> _SkewEstimate:
        if is_small(self.rows) or has_at_most_rows(self.rows, min_rows):
            return _SkewEstimate()
        fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / min_rows)
        keys_df = self.rows.select(*self.keys)
        # Cast first: hashes depend on the data type, and a lookup may store the keys in a wider one.
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in keys_df.schema)
        )
        sample_counts_df = (
            keys_df.sample(fraction, seed=0).rollup(key_hash.alias("digest")).count()
        )
        counts = dict(sample_counts_df.orderBy(desc("count")).take(n_partitions + 1))
        n_sampled = counts.pop(None, 0)
        partition_rows = min(n_sampled / fraction / n_partitions, task_rows)

        hot_hashes = [
            key
            for key, count in counts.items()
            if count / fraction > max(min_rows, partition_rows)
        ]
        slice_rows = max(min_rows, int(partition_rows / _SLICES_PER_PARTITION))
        n_tasks = math.ceil(
            (n_sampled - sum(counts[key] for key in hot_hashes)) / fraction / task_rows
        )
        return _SkewEstimate(
            HotGroups(key_hash.isin(hot_hashes), slice_rows) if hot_hashes else None,
            n_tasks,
        )

    def attach(
        self, lookup_df: DataFrame, how: str = "left", null_safe: bool = False
    ) -> DataFrame:
        """Join the rows to ``lookup_df``, which must have at most one row per key.

        A lookup within the broadcast threshold is broadcast. Otherwise ordinary rows use a shuffle
        join, while rows with hot keys avoid the shuffle through a broadcast join against just the
        lookup rows for those keys.
        """
        join = join_null_safe if null_safe else DataFrame.join
        lookup_df = ensure_bounded_size(lookup_df)
        if fits_broadcast(lookup_df):
            return join(self.rows, broadcast(lookup_df), self.keys, how)
        joined_df = join(self._ordinary_rows(), lookup_df, self.keys, how)
        if self.hot is None:
            return joined_df
        hot_df, hot_lookup_df = (
            df.filter(self.hot.is_member) for df in (self.rows, lookup_df)
        )
        return joined_df.unionByName(
            join(hot_df, broadcast(hot_lookup_df), self.keys, how)
        )

    def _ordinary_rows(self) -> DataFrame:
        return self.rows if self.hot is None else self.rows.filter(~self.hot.is_member)


class WideGroups(Groups):
    """Groups that reuse the skew estimate of ``narrow_groups``, a projection of the same rows.

    This avoids the cost of materialising the extra columns just to sample the keys.
    """

    def __init__(self, rows: DataFrame, narrow_groups: Groups):
        self.rows = rows
        self.keys = narrow_groups.keys
        self._narrow = narrow_groups

    def _estimate(self) -> _SkewEstimate:
        return self._narrow._estimate()


class CachedGroups(Groups, AbstractContextManager):
    """Groups for a loop that joins a new lookup in each iteration; use as a context manager.

    If the lookups cannot be broadcast, the rows are partitioned by key once and cached, so that only
    the lookups are shuffled. Partitions lost with an executor are recomputed from the source table.
    """

    _cached: DataFrame | None = None

    def __exit__(self, *_) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    def _ordinary_rows(self) -> DataFrame:
        if self._cached is None:
            n_partitions = shuffle_partitions(self.rows.sparkSession)
            partitioned_df = (
                super()._ordinary_rows().repartition(n_partitions, *self.keys)
            )
            self._cached = partitioned_df.sortWithinPartitions(*self.keys).cache()
            # Spark only knows the partitioning of a cache once it is materialised.
            self._cached.count()
        return self._cached


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Perform a many-to-one join (left, inner, semi or anti) that tolerates hot keys in ``rows``.

    Like ``Groups.attach``, but ``rows`` is not materialised when the lookup can be broadcast.
    """
    lookup_df = ensure_bounded_size(lookup_df)
    if fits_broadcast(lookup_df):
        join = join_null_safe if null_safe else DataFrame.join
        return join(rows, broadcast(lookup_df), list(keys), how)
    return Groups(rows, keys).attach(lookup_df, how, null_safe)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an equi-join in which null keys match, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin to balance the load before a step that multiplies rows."""
    return rows.repartition(shuffle_partitions(rows.sparkSession))
