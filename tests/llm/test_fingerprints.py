"""Tests for fingerprint digests and distances against a byte-by-byte reference implementation."""

import zlib
from itertools import combinations, pairwise
from math import log

from pyspark.sql.functions import col, lit

from claimsieve.functions.rows import create_literal_df
from claimsieve.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from tests.llm.corpus import documents, generate_text


def compute_reference_digest(text):
    data, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + data
    for offset in range(len(data)):
        for pattern_no, (i, j) in enumerate(combinations(range(4), 2), 1):
            triplet = (
                padded[offset + i] | padded[offset + j] << 8 | padded[offset + 4] << 16
            )
            counts[triplet * 0x9E3779B1**pattern_no % 2**32 >> 24] += 1
    q1, q2, q3 = (sorted(counts)[rank] for rank in (63, 127, 191))
    body = int("".join(str((n > q1) + (n > q2) + (n > q3)) for n in counts), 4)
    length = int(log(len(data) + 1, 1.3))
    ratios = [15 * q // max(q3, 1) for q in (q1, q2)]
    return f"{zlib.crc32(data):08x}{length:02x}{ratios[0]:x}{ratios[1]:x}{body:0128x}"


def compute_reference_difference(a, b):
    length, q1, q2 = (
        abs(int(a[i:j], 16) - int(b[i:j], 16)) for i, j in pairwise([8, 10, 11, 12])
    )
    codes = [
        [int(digest[12:], 16) >> shift & 3 for shift in range(0, 512, 2)]
        for digest in (a, b)
    ]
    bucket_distance = sum((0, 1, 2, 6)[abs(x - y)] for x, y in zip(*codes))
    return min(
        (a[:8] != b[:8]) + 4 * length + 2 * (q1 + q2) + bucket_distance, MAX_DISTANCE
    )


def test_digests_and_distances_match_reference_implementation(spark):
    texts = [
        None,
        "",
        "a",
        "é😀",
        generate_text(0, 50),
        generate_text(0, 60),
        generate_text(0, 60),
        generate_text(1, 9_000),
    ]
    docs = documents(spark, enumerate(texts))
    digests = [digest for (digest,) in docs.select(fingerprint("text")).collect()]
    assert digests == [compute_reference_digest(text) for text in texts]
    pairs = list(combinations(digests, 2))
    pairs_df = create_literal_df(
        spark, [*pairs, (None, digests[0])], "a string, b string"
    )
    actual = [
        distance
        for (distance,) in pairs_df.select(
            digest_distance(col("a"), col("b"))
        ).collect()
    ]
    assert actual == [*(compute_reference_difference(*pair) for pair in pairs), None]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    texts = [
        f"{generate_text(0, 400 - n)} {generate_text(1, n)}".strip()
        for n in (0, 4, 40, 160, 400)
    ]
    score = digest_similarity(fingerprint("text"), fingerprint(lit(texts[0])))
    scores = [
        row[0] for row in documents(spark, enumerate(texts)).select(score).collect()
    ]
    assert scores[0] == 1 and all(
        0 <= current < previous for previous, current in pairwise(scores)
    )


def test_handles_empty_input(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
