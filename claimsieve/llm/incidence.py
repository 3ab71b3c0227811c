"""Build the sparse document-by-n-gram matrix, pruned to the entries a similarity join needs.

The matrix is partitioned into row blocks (a few MB of text each) and column blocks (ranges of the
64-bit n-gram hash). One shuffle computes document frequencies, and a second sends back the columns
shared by multiple documents. Each row block sends a column once, with a pre-aggregated count, so no
n-gram becomes a hot key; the column's remaining cells are passed through without being decoded.
Blocks are shuffled as compressed arrays rather than one row per cell. When there are so many blocks
that these arrays would hold only a few cells, each direction uses a multi-hop shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.recfunctions import repack_fields
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from claimsieve.llm.batches import (
    compress_array,
    records,
    run_start_mask,
    iter_run_slices,
    split_batches,
    decompress_array,
)
from claimsieve.llm.columns import sort_deterministically, null_to_empty
from claimsieve.operators.sizes import shuffle_partitions

# Approximate maximum number of messages per block, which leaves about 50 cells per message.
MAX_FAN_OUT = 8192
# Bytes of input text per column block, equivalent to about a million cells.
_TEXT_PER_COLUMN_BLOCK = 6 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Message payload dtypes. ``row`` indexes into the row block; ``home`` is a column's first row.
_CELL_FIELDS = [("gram", "u8"), ("row_block", "i8"), ("row", "u2")]
_DTYPES_BY_KIND = {
    "rows": np.dtype([("doc_id", "i8"), ("has_id", "?"), ("size", "i8")]),
    "columns": np.dtype([*_CELL_FIELDS, ("n_docs", "u2")]),
    "repeats": np.dtype([("gram", "u8"), ("row", "u2")]),
    "shared": np.dtype([*_CELL_FIELDS, ("n_docs", "i8"), ("home", "i8")]),
}
_MESSAGE_SCHEMA = "stop long, row_block long, kind string, cells binary"
_SPARSE_ROW_SCHEMA = (
    "doc_id long, n_shingles long, twin_key binary, homes array<long>, grams binary"
)


class _ShuffleRoute(NamedTuple):
    """Multi-hop shuffle routing. Each hop resolves one base-``fan_out`` digit of a destination."""

    fan_out: int
    n_hops: int

    @classmethod
    def among(cls, n_blocks: int, max_fan_out: int) -> Self:
        """Return the route with the fewest hops that can address at least ``n_blocks`` blocks."""
        n_hops = next(n for n in count(1) if max_fan_out**n >= n_blocks)
        return cls(next(n for n in count(1) if n**n_hops >= n_blocks), n_hops)

    def column_blocks(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.fan_out**self.n_hops >> 32).view(np.int64)

    def carriers(self, row_blocks: np.ndarray) -> np.ndarray:
        """Return each row block's source shuffle key, toward which its replies are also routed."""
        return self.column_blocks(row_blocks.astype(np.uint64) * _HASH_MULTIPLIER)

    def goals(self, kind: str, cells: np.ndarray) -> np.ndarray:
        is_reply = kind == "shared"
        return (
            self.carriers(cells["row_block"])
            if is_reply
            else self.column_blocks(cells["gram"])
        )

    def send(
        self, kind: str, cells: np.ndarray, current_key: int, hop: int
    ) -> pa.Table:
        """Batch ``cells`` into one message per next key. The last reply hop targets row blocks."""
        if kind == "shared" and hop == self.n_hops:
            next_keys = cells["row_block"]
        else:
            modulus = self.fan_out**hop
            next_keys = (
                current_key - current_key % modulus + self.goals(kind, cells) % modulus
            )
        order = np.argsort(next_keys, kind="stable")
        groups = (order[run] for run in iter_run_slices(next_keys[order]))
        return _messages_to_table(
            (next_keys[group[0]], cells["row_block"][group[0]], kind, cells.take(group))
            for group in groups
        )


def build_sparse_rows(
    docs_df: DataFrame, width: int, percent: int, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` per document, plus three columns set for candidates.

    ``grams`` holds the document's shared n-grams. It is null if less than ``percent`` of its
    n-grams are shared, since it cannot reach that similarity. ``homes`` holds the blocking keys
    from prefix filtering: similar documents share one of their rarest n-grams, and therefore a
    key. Documents with the same ``twin_key`` are similar to each other and have the same overlap
    with every other document.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    # Sort so that a retried task produces the same row blocks.
    texts_df = sort_deterministically(texts_df)
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        shuffle_partitions(docs_df.sparkSession), n_bytes // _TEXT_PER_COLUMN_BLOCK
    )
    route = _ShuffleRoute.among(n_blocks, max_fan_out)

    def sum_columns(messages: pa.Table) -> pa.Table:
        return _sum_columns(messages, route)

    def assemble_rows(messages: pa.Table) -> pa.Table:
        return _assemble_rows(messages, percent)

    messages_df = texts_df.mapInArrow(
        partial(_split_into_blocks, width=width, route=route), _MESSAGE_SCHEMA
    )
    for hop in range(2, route.n_hops + 1):
        messages_df = _merge_and_forward(messages_df, "columns", route, hop)
    messages_df = messages_df.groupBy("stop").applyInArrow(sum_columns, _MESSAGE_SCHEMA)
    for hop in range(2, route.n_hops + 1):
        messages_df = _merge_and_forward(messages_df, "shared", route, hop)
    return messages_df.groupBy("row_block").applyInArrow(
        assemble_rows, _SPARSE_ROW_SCHEMA
    )


def _merge_and_forward(
    messages_df: DataFrame, kind: str, route: _ShuffleRoute, hop: int
) -> DataFrame:
    """Merge messages of the given kind per shuffle key and forward their cells to the next hop."""

    def forward(messages: pa.Table) -> pa.Table:
        outgoing = route.send(
            kind, _decode_messages(messages, kind), messages["stop"][0].as_py(), hop
        )
        return _replace_messages(messages, kind, outgoing)

    return messages_df.groupBy("stop").applyInArrow(forward, _MESSAGE_SCHEMA)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint16), pc.list_value_length(tokens)
    )
    is_word = codes != encoded.dictionary.index("").as_py()
    return hashes[codes[is_word]], rows[is_word]


def _hash_ngrams(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, row index) pairs, sorted by hash and then row."""
    hashes, rows = _hash_words(texts)
    # Otherwise Arrow's pool retains the token memory while NumPy allocates as much again.
    pa.default_memory_pool().release_unused()
    words_left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
    ngrams = np.zeros_like(hashes)
    for offset in range(width):
        ngrams = (
            ngrams + np.roll(hashes, -offset) * (words_left > offset)
        ) * _HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    is_ngram = (words_left >= width) | run_start_mask(rows)
    order = np.argsort(ngrams[is_ngram], kind="stable")
    ngrams = ngrams[is_ngram][order]
    rows = rows[is_ngram][order]
    is_first = run_start_mask(ngrams) | run_start_mask(rows)
    return ngrams[is_first], rows[is_first]


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], width: int, route: _ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << 23
    for row_block, batch in enumerate(split_batches(batches, "text"), first_block):
        ngrams, rows = _hash_ngrams(batch["text"], width)
        is_first = run_start_mask(ngrams)
        n_docs = np.diff(np.flatnonzero(is_first), append=len(ngrams))
        first_cells = {
            "gram": ngrams[is_first],
            "row_block": row_block,
            "row": rows[is_first],
        }
        columns = records(_DTYPES_BY_KIND["columns"], **first_cells, n_docs=n_docs)
        (source_key,) = route.carriers(np.array([row_block]))
        yield from route.send("columns", columns, source_key, hop=1).to_batches()

        ids = batch["doc_id"]
        sizes = np.bincount(rows, minlength=len(batch))
        docs = records(
            _DTYPES_BY_KIND["rows"],
            doc_id=ids.fill_null(0),
            has_id=ids.is_valid(),
            size=sizes,
        )
        repeats = records(
            _DTYPES_BY_KIND["repeats"], gram=ngrams[~is_first], row=rows[~is_first]
        )
        passthrough = [
            (source_key, row_block, "rows", docs),
            (source_key, row_block, "repeats", repeats),
        ]
        yield from _messages_to_table(passthrough).to_batches()


def _sum_columns(messages: pa.Table, route: _ShuffleRoute) -> pa.Table:
    """Reply to each row block with the document frequency and first row of its shared columns."""
    cells = _decode_messages(messages, "columns")
    cells = cells.take(np.argsort(cells["row_block"], kind="stable"))
    _, first_idx, column_idx = np.unique(
        cells["gram"], return_index=True, return_inverse=True
    )
    n_docs = np.bincount(column_idx, cells["n_docs"])
    blocking_keys = cells["row_block"][first_idx] << 16 | cells["row"][first_idx]

    is_shared = n_docs[column_idx] > 1
    cells, column_idx = cells[is_shared], column_idx[is_shared]
    column_stats = {"n_docs": n_docs[column_idx], "home": blocking_keys[column_idx]}
    shared = records(
        _DTYPES_BY_KIND["shared"],
        **{name: cells[name] for name, _ in _CELL_FIELDS},
        **column_stats
    )
    replies = route.send("shared", shared, messages["stop"][0].as_py(), hop=1)
    return _replace_messages(messages, "columns", replies)


def _assemble_rows(messages: pa.Table, percent: int) -> pa.Table:
    docs, repeats, shared = (
        _decode_messages(messages, kind) for kind in ("rows", "repeats", "shared")
    )
    shared = repack_fields(shared[["gram", "row", "n_docs", "home"]])
    shared = shared[np.argsort(shared["gram"])]
    repeat_cells = shared[np.searchsorted(shared["gram"], repeats["gram"])]
    repeat_cells["row"] = repeats["row"]
    cells = np.concatenate([shared, repeat_cells])

    min_overlap = -(-docs["size"] * percent // 100)
    slack = np.bincount(cells["row"], minlength=len(docs)) - min_overlap
    cells = cells[((slack >= 0) & docs["has_id"])[cells["row"]]]
    cells = cells[
        np.lexsort([cells[field] for field in ("gram", "home", "n_docs", "row")])
    ]

    group_keys, blocking_keys, ngrams = ([None] * len(docs) for _ in range(3))
    for run in iter_run_slices(cells["row"]):
        rarest_first = cells[run]
        row = cells["row"][run.start]
        blocking_keys[row] = np.unique(rarest_first["home"][: slack[row] + 1])
        ngrams[row] = rarest_first["gram"].tobytes()
        n_shared = len(rarest_first)
        size = docs["size"][row]
        meets_threshold = 100 * n_shared >= percent * (2 * size - n_shared)
        key_suffix = size if meets_threshold else docs[row]
        group_keys[row] = blake2b(
            ngrams[row] + key_suffix.tobytes(), digest_size=16
        ).digest()
    return pa.table(
        {
            "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
            "n_shingles": docs["size"].copy(),
            "twin_key": pa.array(group_keys, pa.binary()),
            "homes": pa.array(blocking_keys, pa.list_(pa.int64())),
            "grams": pa.array(ngrams, pa.binary()),
        }
    )


def _messages_to_table(
    messages: Iterable[tuple[int, int, str, np.ndarray]],
) -> pa.Table:
    compressed = [(*header, compress_array(cells)) for *header, cells in messages]
    shuffle_keys, row_blocks, kinds, payloads = (
        zip(*compressed) if compressed else [()] * 4
    )
    return pa.table(
        {
            "stop": pa.array(shuffle_keys, pa.int64()),
            "row_block": pa.array(row_blocks, pa.int64()),
            "kind": pa.array(kinds, pa.string()),
            "cells": pa.array(payloads, pa.binary()),
        }
    )


def _decode_messages(messages: pa.Table, kind: str) -> np.ndarray:
    dtype = _DTYPES_BY_KIND[kind]
    payloads = messages.filter(pc.field("kind") == kind)["cells"].to_pylist()
    return np.concatenate(
        [
            np.empty(0, dtype),
            *(decompress_array(payload, dtype) for payload in payloads),
        ]
    )


def _replace_messages(
    messages: pa.Table, kind: str, replacements: pa.Table
) -> pa.Table:
    """Replace all messages of the given kind with ``replacements``."""
    return pa.concat_tables(
        [messages.filter(pc.field("kind") != kind), replacements.cast(messages.schema)]
    )
