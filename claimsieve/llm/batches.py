"""Helpers for tasks that process Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2**15


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES``, never splitting an individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    padded_sizes = np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)
    return iter_run_slices(np.cumsum(padded_sizes, dtype=np.int64) // SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to ``text_column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[text_column])
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        result[name] = fields[name]
    return result


def compress_array(array: np.ndarray) -> bytes:
    """Byte-shuffle and compress a structured array; effective for sorted or small numbers."""
    byte_planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_array(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), dtype)
