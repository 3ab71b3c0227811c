"""Tests for sequence packing: bin constraints, token conservation and best-fit placement."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from claimsieve.functions.rows import create_literal_df
from claimsieve.llm.__main__ import main
from claimsieve.llm.columns import word_count
from claimsieve.llm.packing import pack_sequences
from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns


def pack(spark, rows, **options):
    items_df = create_literal_df(
        spark, rows, "doc_id long, source string, n long, family int"
    )
    return pack_sequences(
        items_df, col("n"), col("family"), 100, 2, **options
    ).collect()


def group_by_bin(chunks):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.position):
        bins[chunk.bin_id].append(chunk)
    return list(bins.values())


def generate_random_items(n_items, max_length):
    rng = random.Random(n_items)
    return [
        (
            n,
            rng.choice([*"aabc", None]),
            rng.randint(1, max_length),
            rng.choice([0, n % 50, None]),
        )
        for n in range(n_items)
    ]


def test_single_shard_matches_brute_force_best_fit(spark):
    rows, bins = generate_random_items(300, 70), []
    for item in sorted(rows, key=lambda row: (-row[2], row[0])):
        candidate_bins = [
            members
            for members in bins
            if sum(member[2] for member in members) + item[2] <= 100
            and len({member[1] for member in [*members, item]}) <= 2
            and (item[3] is None or all(member[3] != item[3] for member in members))
        ]
        if candidate_bins:
            max(
                candidate_bins, key=lambda members: sum(member[2] for member in members)
            ).append(item)
        else:
            bins.append([item])
    actual = [
        [chunk.doc_id for chunk in chunks] for chunks in group_by_bin(pack(spark, rows))
    ]
    assert sorted(actual) == sorted(
        [member[0] for member in members] for members in bins
    )


def test_multiple_shards_preserve_tokens_and_constraints_in_any_input_order(spark):
    rows = generate_random_items(600, 260)
    chunks = pack(spark, rows, shard_pieces=64)
    packed_tokens = Counter()
    for members in group_by_bin(chunks):
        ends = [chunk.position + chunk.length for chunk in members]
        assert [chunk.position for chunk in members] == [0, *ends[:-1]] and ends[
            -1
        ] <= 100
        clusters = [chunk.cluster for chunk in members if chunk.cluster is not None]
        assert (
            len(set(clusters)) == len(clusters)
            and len({c.source for c in members}) <= 2
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == packed_tokens[chunk.doc_id]
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == {row[0]: row[2] for row in rows}
    assert set(pack(spark, rows[::-1], shard_pieces=64)) == set(chunks)


def test_stored_documents_pack_with_high_utilization(spark, medium_dir, tmp_path):
    main(["packed_sequences", medium_dir, str(tmp_path / "packed")])
    chunks = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert sum(chunk.length for chunk in chunks) > 0.98 * 2048 * len(
        group_by_bin(chunks)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "start", "length", "bin_id", "cluster"
    )
    by_doc = defaultdict(list)
    for chunk in pack_sequences(docs, word_count("text"), col("text")).collect():
        by_doc[chunk.doc_id].append(chunk)
    assert [(c.length, c.bin_id) for n in (1, 2, 3) for c in by_doc[n]] == [
        (0, None)
    ] * 3
    assert (len(by_doc[4]), len(by_doc[None])) == (30, 1)
    assert {c.copy for c in by_doc[5]} == {0, 1} and len(
        {c.bin_id for c in by_doc[5]}
    ) == 2
    assert (
        pack_sequences(documents(spark, []), word_count("text"), col("text")).collect()
        == []
    )
