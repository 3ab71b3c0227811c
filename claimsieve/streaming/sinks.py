"""Idempotent sinks and the base class for streaming jobs.

Messages can arrive arbitrarily late, so no watermark could safely evict rows from a state store.
State is kept in warehouse tables instead, and each micro-batch reads only the range it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from claimsieve.operators.scratch import snapshot_with_metrics, scratch_scope
from claimsieve.sources.versioned import Table
from claimsieve.sources.warehouse import Warehouse

WRITER = "stream"

# Compact a table once it has more than _MAX_SMALL_BATCHES parts below _SMALL_BATCH_ROWS rows.
_MAX_SMALL_BATCHES = 32
_SMALL_BATCH_ROWS = 1_000_000


class StreamJob:
    """Base class for a streaming job whose output table and checkpoint share the same ``name``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise
    it processes all available data and stops.
    """

    name: str

    def __init__(self, warehouse: Warehouse, every: str | None = None):
        self.warehouse = warehouse
        self.table = warehouse[self.name]
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def read(self) -> DataFrame:
        """Read the output of all committed batches."""
        return self.table.read()

    def _journal(self, suffix: str, key: str) -> "Journal":
        return Journal(self.warehouse[f"{self.name}_{suffix}"], key)

    def _start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query. ``process_batch`` must be idempotent, as the last batch may be replayed."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        checkpoint = self.warehouse.location / "_checkpoints" / self.name
        writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).trigger(
            **self._trigger
        )
        return writer.start(checkpointLocation=checkpoint.path)


class Journal:
    """A log of a stream's input rows, deduplicated by ``key`` and tagged with their ``batch_id``."""

    def __init__(self, table: Table, key: str):
        self.table = table
        self.key = key

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's new rows. Replaying the batch returns the same rows."""
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        append_once(
            self.table, get_new_records(tagged_df, self.table, self.key), batch_id
        )
        return self.table.read().filter(col("batch_id") == batch_id)

    def around(self, df: DataFrame, days_before: int, days_after: int) -> DataFrame:
        """Return entries within the epoch ``day`` range of ``df``, extended by the given margins."""
        start_day, end_day = df.agg(
            F.min("day") - days_before, F.max("day") + days_after
        ).first()
        return self.table.read().filter(col("day").between(start_day, end_day))


def get_new_records(
    batch_df: DataFrame, table: Table, key: str = "msg_id"
) -> DataFrame:
    """Return the distinct rows of a batch whose key is not already in ``table``.

    Duplicates are removed before the shuffle. IDs are assigned in increasing order, so filtering on
    the batch's ID range lets Parquet predicate pushdown skip nearly all of the table.
    """
    if table.current() is None:
        return batch_df.distinct()
    distinct_df, key_range = snapshot_with_metrics(
        batch_df.distinct(), low=F.min(key), high=F.max(key)
    )
    existing_keys_df = (
        table.read()
        .select(key)
        .filter(col(key).between(key_range["low"], key_range["high"]))
    )
    return distinct_df.join(existing_keys_df, key, "left_anti")


def append_once(
    table: Table,
    df: DataFrame,
    batch_id: int,
    max_small_batches: int = _MAX_SMALL_BATCHES,
) -> None:
    """Append a batch idempotently, skipping it if it is the last batch committed to ``table``."""
    if not table.holds(WRITER, batch_id):
        table.extend(table.stage(df), **{WRITER: batch_id})
        merge_small_batches(table, max_small_batches)


def merge_small_batches(
    table: Table, max_small_batches: int = _MAX_SMALL_BATCHES
) -> None:
    """Compact small parts so that frequent appends do not accumulate many small files."""
    version = table.published()
    small_parts = {
        part: n_rows
        for part, n_rows in version.parts.items()
        if n_rows < _SMALL_BATCH_ROWS
    }
    if len(small_parts) > max_small_batches:
        compacted_df = table.read(version.with_parts(small_parts)).hint("rebalance")
        table.extend(table.stage(compacted_df), without=small_parts)
