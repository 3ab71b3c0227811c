"""Locality-sensitive text fingerprints based on bucket count quartiles.

The scheme follows TLSH (Oliver, Cheng and Chen, 2013), with a custom hash function. Byte triplets
from a sliding window are counted in buckets, and each bucket is encoded as the quartile of its
count. A digest is a hex string: a checksum (8 digits), the length class (2), two quartile ratios
(1 each) and two bits per bucket.
"""

import zlib
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
)

from claimsieve.llm.columns import evaluate_once, null_to_empty

# The distance between two digests whose buckets match only by chance.
MAX_DISTANCE = 416

_BUCKETS = 256
_WINDOW_SIZE = 5
_CHUNK_BYTES = 2**15
_HEADER_DIGITS = 12
_LOW_BITS_MASK = 0x55555555
# A triplet is a byte plus two of the previous four. Each offset pair has its own odd multiplier.
_TRIPLET_OFFSETS = list(combinations(range(_WINDOW_SIZE - 1), 2))
_HASH_MULTIPLIERS = np.array(
    [[pow(0x9E3779B1, n + 1, 2**32)] for n in range(len(_TRIPLET_OFFSETS))], np.uint32
)


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text, regardless of length. Null is treated as empty text."""
    return arrow_udf(_compute_digests, "string")(null_to_empty(text).cast("binary"))


def digest_distance(a: Column, b: Column) -> Column:
    """Return the digest distance, from 0 (equal) to ``MAX_DISTANCE``; null if either is null."""
    return evaluate_once(
        array(a, b), lambda digests: _compute_distance(digests[0], digests[1])
    )


def digest_similarity(a: Column, b: Column) -> Column:
    """Convert ``digest_distance`` to a similarity score from 0 (unrelated) to 1 (equal digests)."""
    return 1 - digest_distance(a, b) / MAX_DISTANCE


def _compute_distance(a: Column, b: Column) -> Column:
    def field_distance(position: int, digits: int) -> Column:
        return F.abs(
            _parse_hex_field(a, lit(position), digits)
            - _parse_hex_field(b, lit(position), digits)
        )

    def add_bucket_distance(acc: Column, position: Column) -> Column:
        code_pair = array(
            _parse_hex_field(a, position, 8), _parse_hex_field(b, position, 8)
        )
        return acc + evaluate_once(
            code_pair, lambda codes: _bucket_distance(codes[0], codes[1])
        )

    header_distance = (
        least(field_distance(1, 8), lit(1))
        + 4 * field_distance(9, 2)
        + 2 * (field_distance(11, 1) + field_distance(12, 1))
    )
    positions = lit(list(range(_HEADER_DIGITS + 1, _HEADER_DIGITS + _BUCKETS // 2, 8)))
    total = aggregate(positions, header_distance, add_bucket_distance)
    return when(a.isNotNull() & b.isNotNull(), least(total, lit(MAX_DISTANCE)))


def _parse_hex_field(digest: Column, position: Column, digits: int) -> Column:
    return conv(substring(digest, position, digits), 16, 10).cast("long")


def _bucket_distance(a: Column, b: Column) -> Column:
    """Sum the per-bucket quartile distances, scoring lowest versus highest as 6 instead of 3."""
    diff_bits = a.bitwiseXOR(b)
    low = diff_bits.bitwiseAND(_LOW_BITS_MASK)
    high = shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
    outer_quartile_mask = bitwise_not(a.bitwiseXOR(shiftright(a, 1)))
    high_only = high.bitwiseAND(bitwise_not(low))
    both_bits = high.bitwiseAND(low)
    return (
        bit_count(low)
        + 2 * bit_count(high_only)
        + 5 * bit_count(both_bits.bitwiseAND(outer_quartile_mask))
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array([_digest(text.as_py()) for text in texts], pa.string())


def _digest(text: bytes) -> str:
    padded = np.frombuffer(bytes(_WINDOW_SIZE - 1) + text, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _CHUNK_BYTES):
        counts += _count_triplets(
            padded[start : start + _CHUNK_BYTES + _WINDOW_SIZE - 1]
        )
    q1, q2, q3 = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4].tolist()
    quartiles = np.searchsorted([q1, q2, q3], counts)
    body = (quartiles.reshape(-1, 4) @ [64, 16, 4, 1]).astype(np.uint8).tobytes().hex()
    length_class = int(log(len(text) + 1, 1.3))
    ratios = "".join(f"{15 * quartile // max(q3, 1):x}" for quartile in (q1, q2))
    return f"{zlib.crc32(text):08x}{length_class:02x}{ratios}{body}"


def _count_triplets(chunk: np.ndarray) -> np.ndarray:
    n_windows = len(chunk) - _WINDOW_SIZE + 1
    low = chunk.astype(np.uint32)
    middle = low << 8
    triplets = np.stack(
        [
            low[i : i + n_windows] | middle[j : j + n_windows]
            for i, j in _TRIPLET_OFFSETS
        ]
    )
    triplets |= low[_WINDOW_SIZE - 1 :] << 16
    triplets *= _HASH_MULTIPLIERS
    triplets >>= 24
    return np.bincount(triplets.ravel(), minlength=_BUCKETS)
