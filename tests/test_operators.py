"""Tests for generic operators against brute-force results on skewed, null-key and small groups."""

import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence

from claimsieve.functions.rows import create_literal_df
from claimsieve.operators import ordered, set_overlap
from claimsieve.operators.cutoffs import compute_table_percentiles
from claimsieve.operators.graph import connected_components, find_nearest_sources
from claimsieve.operators.parallel import run_in_parallel
from claimsieve.operators.percentiles import compute_grouped_percentiles
from claimsieve.operators.scratch import materialise_if_needed, scratch_scope, snapshot
from claimsieve.operators.sizes import fits_broadcast, is_small
from claimsieve.operators.skew import Groups, attach, join_null_safe
from claimsieve.session import session_settings
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 6 + list("abcdefghijklmn")
    return [
        (n, rng.choice(keys), rng.choice([None, *range(-50, 200)])) for n in range(400)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return snapshot(create_literal_df(spark, rows, "id long, key string, value long"))


def test_detects_hot_keys_above_row_threshold(table, at_scale):
    _, hot_df = Groups(table, ["key"]).hot.split(table)
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert Groups(table, ["id"]).hot is None


def test_groups_that_fit_an_average_partition_are_not_hot(spark, at_scale):
    uniform_df = snapshot(spark.range(10_000).selectExpr("id % 20 AS key"))
    assert Groups(uniform_df, ["key"]).hot is None
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert Groups(uniform_df, ["key"]).hot.split(uniform_df)[0].isEmpty()


def test_scan_matches_brute_force_per_group(table, rows, either_route):
    result = ordered.scan(
        table,
        ["key"],
        [desc("id")],
        total=ordered.sum_preceding("value"),
        high=ordered.max_preceding("value"),
        low=ordered.min_preceding("value"),
        whole=ordered.group_sum("value"),
        before=ordered.lag_row("id", "value"),
        after=ordered.lead_row("id", "value"),
    ).collect()
    assert sorted(row.id for row in result) == list(range(len(rows)))
    for row in result:
        group = [(n, value) for n, key, value in reversed(rows) if key == row.key]
        position = group.index((row.id, row.value))
        preceding = [value for _, value in group[:position] if value is not None]
        assert row.total == sum(preceding)
        assert (row.low, row.high) == (
            min(preceding, default=None),
            max(preceding, default=None),
        )
        assert row.whole == sum(value or 0 for _, value in group)
        assert (row.before, row.after) == (
            [None, *group][position],
            [*group, None][position + 1],
        )


def test_hot_key_window_partitions_stay_within_row_limit(table, at_scale):
    count = ordered.group_sum(lit(1))
    local_count = ordered.WindowFunction(
        count.value, count.over, count.summarise, lambda _, local: local
    )
    sizes = ordered.scan(table, ["key"], ["id"], size=local_count)
    assert sizes.agg(F.max("size")).first()[0] <= 25


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_attach_matches_plain_join(spark, table, at_scale, how):
    lookup = create_literal_df(
        spark, [("hot", 1), (None, 2), ("a", 3), ("z", 4)], "key string, x int"
    )
    assert_same_rows(
        attach(table, lookup, ["key"], how), table.join(lookup, "key", how)
    )
    null_safe_df = attach(table, lookup, ["key"], how, null_safe=True)
    assert_same_rows(null_safe_df, join_null_safe(table, lookup, ["key"], how))


def test_skew_join_handles_wider_lookup_key_type(spark, at_scale):
    int_key_df = snapshot(spark.range(300).selectExpr("CAST(id div 200 AS INT) AS key"))
    lookup = create_literal_df(
        spark, [(0, "hot"), (2**40, "too wide")], "key long, x string"
    )
    assert_same_rows(
        attach(int_key_df, lookup, ["key"]), int_key_df.join(lookup, "key", "left")
    )


def test_row_numbers_and_ranks_are_global_across_partitions(spark, table, rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ordered.with_row_number(table, [desc("id")], "place")
        ranked = ordered.with_global_rank(table, col("id") % 7, "id", "rank")
    assert collect_by_key(numbered, "place", "id") == {
        n: len(rows) - n for n, _, _ in rows
    }
    expected = {n: 1 + sum(m % 7 > n % 7 for m, _, _ in rows) for n, _, _ in rows}
    assert collect_by_key(ranked, "rank", "id") == expected


def test_grouped_percentiles_match_numpy(table, rows, either_route):
    percentiles = {f"p{p}": Decimal(p) / 100 for p in (0, 25, 50, 95, 100)}
    result = compute_grouped_percentiles(table, ["key"], "value", percentiles).collect()
    assert len(result) == 16
    for row in result:
        values = [
            value for _, key, value in rows if key == row.key and value is not None
        ]
        expected = np.quantile(values, [float(q) for q in percentiles.values()])
        assert [float(row[name]) for name in percentiles] == pytest.approx(expected)


def test_hot_key_percentiles_keep_extra_aggregates_for_close_equal_or_null_values(
    spark, at_scale
):
    values = {"close": [1e6 + n * 1e-6 for n in range(300)], "equal": [-2.5] * 300}
    pairs = [(key, v) for key in values for v in [*values[key], None]] + [
        ("missing", None)
    ] * 300
    df = create_literal_df(spark, pairs, "key string, value double")
    row_count = F.count("*").alias("size")
    result = compute_grouped_percentiles(
        df, ["key"], "value", {"p": Decimal("0.9")}, row_count
    ).collect()
    assert sorted(result) == [
        (
            "close",
            pytest.approx(np.quantile(values["close"], 0.9), rel=1e-15),
            300,
            301,
        ),
        ("equal", -2.5, 300, 301),
        ("missing", None, 0, 300),
    ]


def test_table_percentiles_separate_close_scores_and_handle_ties(spark):
    rng = random.Random(2)
    columns = {
        "close": [0.5 + rng.randrange(300) * 1e-12 for _ in range(1000)] + [1.0],
        "tied": [0.07] * 995 + [rng.random() for _ in range(6)],
        "wide": [rng.uniform(-1e6, 1e6) for _ in range(1001)],
        "absent": [None] * 1001,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    percentiles = [Decimal(text) for text in ("0", "0.3337", "0.99", "0.999", "1")]
    scores = create_literal_df(spark, zip(*columns.values()), schema)
    result = compute_table_percentiles(scores, list(columns), percentiles)
    assert result.pop("absent") == [None] * len(percentiles)
    for name, values in result.items():
        expected = np.quantile(columns[name], [float(q) for q in percentiles])
        np.testing.assert_allclose(values, expected, rtol=1e-13)


@pytest.mark.parametrize(
    "min_shared, min_jaccard", [(4, Fraction(0)), (2, Fraction(2, 5))]
)
def test_set_overlap_matches_all_pairs_comparison(spark, min_shared, min_jaccard):
    rng = random.Random(3)
    probabilities = [1, 0.9, 0.4, 0.2, 0.1] + [0.03] * 60
    sets = {
        n: {i for i, p in enumerate(probabilities) if rng.random() < p}
        for n in range(400)
    }
    members = [(owner, item) for owner, items in sets.items() for item in items]
    members = create_literal_df(spark, members, "owner long, item long")
    result = set_overlap.find_overlapping_sets(
        members, min_shared, min_jaccard
    ).collect()
    expected = [
        (a, b, len(sets[a]), len(sets[b]), n_shared)
        for a, b in combinations(sets, 2)
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
        and n_shared >= min_jaccard * len(sets[a] | sets[b])
    ]
    assert expected and sorted(map(tuple, result)) == expected


def test_item_in_every_set_generates_no_candidate_pairs(spark, monkeypatch):
    row_counts = []

    def spy_snapshot(df):
        snapshot_df = snapshot(df)
        row_counts.append(snapshot_df.count())
        return snapshot_df

    monkeypatch.setattr(set_overlap, "snapshot", spy_snapshot)
    members = spark.range(5000).selectExpr(
        "id AS owner", "explode(array(-1, id div 2)) AS item"
    )
    assert set_overlap.find_overlapping_sets(members, 2).count() == 2500
    assert max(row_counts) <= 10_000


@pytest.mark.parametrize("min_shared", [1, 5])
def test_finds_all_overlaps_among_small_and_large_sets_of_frequent_items(
    spark, min_shared
):
    rng = random.Random(5)
    sets = {
        n: set(rng.sample(range(130), rng.choice([6, 9, 12, 40, 120])))
        for n in range(90)
    }
    members = [(owner, item) for owner, items in sets.items() for item in items]
    members = create_literal_df(spark, members, "owner long, item long")
    result = (
        set_overlap.find_overlapping_sets(members, min_shared)
        .select("a", "b", "shared")
        .collect()
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    assert sorted(result) == [pair for pair in overlaps if pair[2] >= min_shared]


def test_small_sets_of_frequent_items_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    original_filter = set_overlap._promising_pairs
    sets = [set(rng.sample(range(60), 6)) for _ in range(2000)]

    def spy_filter(candidates, *thresholds):
        candidate_counts.append(candidates.count())
        return original_filter(candidates, *thresholds)

    monkeypatch.setattr(set_overlap, "_promising_pairs", spy_filter)
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    result = set_overlap.find_overlapping_sets(
        create_literal_df(spark, members, "owner long, item long"), 5
    )
    assert result.count() == sum(len(a & b) >= 5 for a, b in combinations(sets, 2))
    assert candidate_counts[0] < 3_000


def test_components_and_distances_match_breadth_first_search(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(40)),
        (70, 71),
        (72, 71),
        (70, 72),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)

    def compute_distances(start):
        hops, queue = {start: 0}, [start]
        for node in queue:
            for neighbour in neighbours[node] - hops.keys():
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
        return hops

    edges_df = create_literal_df(spark, edges, "a long, b long")
    expected = {node: min(compute_distances(node)) for node in neighbours}
    assert (
        collect_by_key(connected_components(edges_df), "component", "node") == expected
    )

    sources = [*chain[::8], 7, 3, 999]
    nearest = {}
    for source in sources:
        for node, hops in compute_distances(source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    result = find_nearest_sources(
        edges_df, create_literal_df(spark, zip(sources), "node long")
    ).collect()
    assert sorted((row.node, (row.hops, row.source)) for row in result) == sorted(
        nearest.items()
    )


def test_snapshots_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    outer_snapshot = snapshot(spark.range(3))
    with scratch_scope(spark):
        file = snapshot(spark.range(3)).inputFiles()[0].removeprefix("file://")
        assert file.startswith(checkpoint_dir) and Path(file).exists()
    assert not Path(file).exists() and outer_snapshot.count() == 3


def test_parallel_jobs_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope(spark):
        snapshot_df, n = run_in_parallel(
            spark, lambda: snapshot(spark.range(3)), spark.range(5).count
        )
        file = Path(snapshot_df.inputFiles()[0].removeprefix("file://"))
        assert (snapshot_df.count(), n) == (3, 5)
    assert not file.exists()
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)


def test_size_checks_account_for_compression(spark):
    constant_df = snapshot(spark.range(6_000_000).select(lit(1).alias("x")))
    assert not fits_broadcast(constant_df) and not is_small(constant_df)
    assert not fits_broadcast(spark.createDataFrame([(1,)], "x int"))


def test_broadcast_check_uses_estimated_output_size(spark, table):
    exploded = table.withColumn("n", explode(sequence(lit(1), lit(10**7))))
    assert not fits_broadcast(exploded) and not fits_broadcast(table.join(table, "key"))
    assert fits_broadcast(
        table.join(exploded, "key", "left_anti").groupBy("key").count()
    )
    half_df = snapshot(spark.range(3_000_000).select(lit(1).alias("x")))
    assert fits_broadcast(half_df) and not fits_broadcast(half_df.union(half_df))


def test_materialises_only_dataframes_that_need_a_shuffle(table, at_scale):
    filtered = table.filter("id > 3")
    aggregated = table.groupBy("key").count()
    assert materialise_if_needed(filtered) is filtered
    assert set(materialise_if_needed(aggregated).inputFiles()).isdisjoint(
        table.inputFiles()
    )
