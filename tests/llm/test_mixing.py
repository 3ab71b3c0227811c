"""Tests for source mixing: per-source targets, block sizes and block scheduling."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from claimsieve.llm.mixing import MixtureConfig, mix_sources, round_robin_weights
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

WEIGHTS = (3, 1, 2)
# Sources in code point order. The budget is 15,000 words; "B" and the null source hit their caps.
SIZES = {"B": 200, "a": 4_000, "é": 4_800, None: 1_000}
TARGETS = {"B": 400, "a": 4_200, "é": 8_400, None: 2_000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 20)]
    return documents(
        spark,
        [(n, generate_text(n, 13 + n % 2 * 14), s) for n, s in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(
        docs, round_robin_weights(*WEIGHTS), MixtureConfig(block_tokens=50)
    )


def test_each_source_meets_its_target_and_repeats_only_after_a_full_epoch(mixture):
    sampled_tokens = Counter()
    epochs = defaultdict(set)
    for row in mixture.usage().collect():
        assert (row.source_size, row.target) == (SIZES[row.source], TARGETS[row.source])
        sampled_tokens[row.source] += row.taken
        epochs[row.source].add(row.taken // row.size)
    assert sampled_tokens == TARGETS
    assert epochs == {"B": {2}, "a": {1, 2}, "é": {1, 2}, None: {2}}


def test_blocks_have_equal_size_and_follow_golden_ratio_schedule(mixture):
    pieces_by_slot = defaultdict(list)
    for piece in mixture.pieces.orderBy("slot", "position").collect():
        pieces_by_slot[piece.slot].append(piece)
    for pieces in pieces_by_slot.values():
        ends = list(accumulate(piece.length for piece in pieces))
        assert [piece.position for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] == 50

    boundaries = list(accumulate(TARGETS.values()))
    next_block = Counter()
    for slot in range(300):
        point = (slot + 1) * (5**0.5 - 1) / 2 % 1 * 15_000
        source_no = sum(point >= boundary for boundary in boundaries)
        assert all(
            (p.source_no, p.block) == (source_no, next_block[source_no])
            for p in pieces_by_slot[slot]
        )
        next_block[source_no] += 1
    assert sum(slot >= 300 for slot in pieces_by_slot) <= 4


def test_mixing_is_independent_of_partitioning_and_uses_no_python_udfs(
    docs, mixture, at_scale
):
    repartitioned = mix_sources(
        docs.repartition(5),
        round_robin_weights(*WEIGHTS),
        MixtureConfig(block_tokens=50),
    )
    assert sorted(repartitioned.usage().collect()) == sorted(mixture.usage().collect())
    plan = get_physical_plan(repartitioned.usage())
    assert not any(
        marker in plan
        for marker in ("Python", "Arrow", "SinglePartition", "NestedLoop")
    )


def test_sampled_documents_match_reported_word_usage(docs, mixture):
    originals = dict(docs.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in mixture.drawn_from(docs).collect():
        assert originals[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == {row.doc_id: row.taken for row in mixture.usage().collect()}


def test_excludes_sources_with_null_weight(docs):
    usage = mix_sources(
        docs, when(col("source") == "a", 1), MixtureConfig(budget=0.1)
    ).usage()
    assert usage.filter("taken > 0").groupBy("source").sum("taken").collect() == [
        ("a", 1_000)
    ]


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "target", "taken", "slot", "_draw"
    )
    mixture = mix_sources(docs, round_robin_weights(*WEIGHTS))
    usage = sorted(mixture.usage().collect(), key=lambda row: row.doc_id or 9)
    assert [row.taken for row in usage] == [0, 0, 0, 89_945, 80, 80, 60]
    sampled_docs = mixture.drawn_from(docs)
    assert sampled_docs.columns == docs.columns
    assert sum(len(row.text.split()) for row in sampled_docs.collect()) == 90_165


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_with_no_words(spark, rows):
    usage = mix_sources(documents(spark, rows), round_robin_weights(*WEIGHTS)).usage()
    assert [row[:5] for row in usage.collect()] == [(1, 0, 0, 0.0, 0)] * len(rows)
