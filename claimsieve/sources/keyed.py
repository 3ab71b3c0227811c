"""Merge-on-read tables that support small, frequent upserts without a full rewrite."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimsieve.operators.ordered import latest_per_key
from claimsieve.sources.versioned import Table, Version


@dataclass(frozen=True)
class KeyedTable:
    """A table that resolves each key to its latest row, ranked by the ``order`` columns.

    Updates are appended, so they may arrive out of order or more than once. Small parts are
    compacted when the part count exceeds ``max_parts``. If ``bucket`` names one of the key columns,
    rows are clustered by it so that filters on that column can skip most other data.
    """

    table: Table
    keys: list[str]
    order: Sequence[str]
    max_parts: int = 16
    bucket: str | None = None

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Empty input leaves the data unchanged."""
        staged = self._stage(df)
        if staged.n_rows or self.table.current() is None:
            self.table.extend(staged)
        version = self.table.published()
        if len(version.parts) > self.max_parts:
            small_parts = _select_parts_to_compact(version.parts)
            compacted_df = latest_per_key(
                self.table.read(version.with_parts(small_parts)), self.keys, self.order
            )
            self.table.extend(self._stage(compacted_df), without=small_parts)

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        If one part holds most of the rows, its keys are only sorted if other parts also contain them.
        """
        version = self.table.published()
        df = self.table.read(version)
        delta_parts = dict(version.parts)
        largest_part = max(delta_parts, key=delta_parts.get)
        base_version = version.with_parts({largest_part: delta_parts.pop(largest_part)})
        if not delta_parts:
            return df
        if 2 * base_version.n_rows <= version.n_rows:
            return latest_per_key(df, self.keys, self.order)
        base_df = self.table.read(base_version)
        delta_df = self.table.read(version.with_parts(delta_parts))
        candidates_df = delta_df.unionByName(
            base_df.join(delta_df, self.keys, "left_semi")
        )
        return latest_per_key(candidates_df, self.keys, self.order).unionByName(
            base_df.join(delta_df, self.keys, "left_anti")
        )

    def _stage(self, df: DataFrame) -> Version:
        if self.bucket:
            df = df.hint("rebalance", self.bucket).sortWithinPartitions(self.bucket)
        return self.table.stage(df)


def _select_parts_to_compact(parts: Mapping[str, int]) -> dict[str, int]:
    """Select parts to compact, skipping the largest while it has more rows than the rest combined."""
    small_parts = dict(parts)
    for part in sorted(parts, key=parts.get, reverse=True)[:-2]:
        if 2 * parts[part] <= sum(small_parts.values()):
            break
        del small_parts[part]
    return small_parts
