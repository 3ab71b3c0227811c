"""Pack documents into training sequences using best-fit decreasing with conflict constraints.

Documents are hash-partitioned into shards of bounded size, so a large source or duplicate cluster
is spread across all shards. Within a shard, pieces are placed longest first, each into the
compatible bin that leaves the least free space.
"""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimsieve.llm.columns import with_duplicate_index
from claimsieve.operators.scratch import snapshot_with_metrics

_PIECE_COLUMNS = ["doc_id", "copy", "source", "cluster", "start", "length"]


def pack_sequences(
    docs: DataFrame,
    size: Column,
    cluster: Column,
    capacity: int = 2048,
    max_sources: int = 4,
    shard_pieces: int = 2048,
) -> DataFrame:
    """Pack documents into bins and return one row per document piece.

    Each row places ``length`` tokens, beginning at ``start``, at ``position`` in ``bin_id``. A bin
    holds at most ``capacity`` tokens, ``max_sources`` distinct sources and one piece per duplicate
    ``cluster``, which is returned as a hash. A document is split only if its ``size`` exceeds the
    capacity, into full-size pieces and a remainder. The result is independent of input order.

    A document with null or zero size produces one row with a null bin. A null source counts as a
    source, and a null cluster never conflicts. Duplicate rows are all packed and are distinguished
    by ``copy``.
    """
    if min(capacity, max_sources, shard_pieces) < 1:
        raise ValueError("capacity, max_sources and shard_pieces must be positive")
    items = docs.select(
        "doc_id",
        "source",
        when(cluster.isNotNull(), xxhash64(cluster)).alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    items, metrics = snapshot_with_metrics(
        items, pieces=F.sum(ceil(col("size") / capacity))
    )
    n_shards = (metrics["pieces"] or 0) // shard_pieces + 1

    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    pieces = with_duplicate_index(items, items.columns).withColumn(
        "start", explode(starts)
    )
    pieces = pieces.withColumn(
        "length", least(col("size") - col("start"), lit(capacity))
    )
    null_placement = {name: lit(None).cast("long") for name in ("bin_id", "position")}
    empty_docs = (
        pieces.filter(col("size") == 0)
        .select(_PIECE_COLUMNS)
        .withColumns(null_placement)
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
        ]
        shard = shard.select(_PIECE_COLUMNS).sort_by(sort_keys)
        local_bin_ids, positions = _pack_best_fit(shard, capacity, max_sources)
        bin_ids = pa.array(local_bin_ids * n_shards + key[0].as_py())
        return shard.append_column("bin_id", bin_ids).append_column(
            "position", pa.array(positions)
        )

    shard_id = pmod(xxhash64(*_PIECE_COLUMNS), lit(n_shards)).alias("shard")
    shards = (
        pieces.filter(col("size") > 0)
        .select(*_PIECE_COLUMNS, shard_id)
        .groupBy("shard")
    )
    return shards.applyInArrow(pack_shard, empty_docs.schema.toNullable()).unionByName(
        empty_docs
    )


def _pack_best_fit(shard: pa.Table, capacity: int, max_sources: int) -> np.ndarray:
    """Place a shard's pieces in row order using best fit; return their bin ids and positions."""
    # Sorted by free space: (free space, bin id, source bitmask, cluster bitmask).
    open_bins: list[tuple[int, int, int, int]] = []
    placements, n_bins = [], 0
    pieces = zip(
        shard["length"].to_pylist(),
        _assign_bitmasks(shard["source"]),
        _assign_bitmasks(shard["cluster"], None),
    )
    for length, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[index]
            if (
                not cluster_mask & cluster_bit
                and (source_mask | source_bit).bit_count() <= max_sources
            ):
                del open_bins[index]
                break
        else:
            free_space = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_id, capacity - free_space))
        if free_space > length:
            insort(
                open_bins,
                (
                    free_space - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return np.array(placements, np.int64).T


def _assign_bitmasks(values: pa.ChunkedArray, *ignored_values: object) -> list[int]:
    """Map each distinct value to a unique single-bit mask, and ``ignored_values`` to 0."""
    masks = dict.fromkeys(ignored_values, 0)
    return [masks.setdefault(value, 1 << len(masks)) for value in values.to_pylist()]
