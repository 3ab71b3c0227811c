"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit

from claimsieve.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from claimsieve.llm.queries import near_duplicate_classes
from claimsieve.llm.tables import read_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def cluster_brute_force(rows, width, percent):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[i : i + width]) for i in starts}
    component, n_links = {i: i for i in shingles}, dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([component[a], component[b]])
            component = {i: low if c == high else c for i, c in component.items()}
    return sorted((i, len(shingles[i]), component[i], n_links[i]) for i in shingles)


def generate_near_duplicates():
    """Generate ``(id, text)`` rows with similarities close to the threshold.

    Covers cumulative and independent edits of a base text, very short texts and a shared footer.
    """
    rng, texts = random.Random(3), []
    for group_no in range(6):
        words = generate_text(group_no, 30 + 25 * group_no).split()
        for _ in range(40):
            edited = list(words)
            edited[rng.randrange(len(words))] = rng.choice(
                ["", "X", "x", "É", "é", "a b\vc"]
            )
            words = edited if group_no % 2 else words
            texts.append(" ".join(edited) + "\n" + generate_text("footer", 12))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(80)]
    texts += [
        f"{generate_text('stem', 60)} {generate_text(n, n % 9)}" for n in range(30)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, stripe_docs", [(4, 85, 7), (5, 80, 128), (1, 50, 9)]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, percent, stripe_docs):
    rows = generate_near_duplicates()
    clusters = cluster_near_duplicates(
        documents(spark, rows).repartition(3), width, percent, stripe_docs
    )
    assert sorted(clusters.collect()) == cluster_brute_force(rows, width, percent)


@pytest.mark.parametrize("max_fan_out", [2, 3])
def test_multi_stage_fan_out_produces_same_clusters(spark, max_fan_out):
    rows = generate_near_duplicates()
    clusters = cluster_near_duplicates(
        documents(spark, rows).repartition(7), max_fan_out=max_fan_out
    )
    assert sorted(clusters.collect()) == cluster_brute_force(rows, 5, 80)


def test_query_matches_brute_force_on_stored_documents(spark, small_dir, at_scale):
    rows = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert sorted(
        near_duplicate_classes(spark, small_dir).collect()
    ) == cluster_brute_force(rows, 4, 85)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 20).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    clusters = cluster_near_duplicates(documents(spark, rows), width=1, percent=85)
    assert sorted(clusters.collect()) == [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (6, generate_text("long", 59_000), None),
        (7, generate_text("anonymous", 30), "web"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "component_id", "grams", "_digest"
    )
    assert sorted(
        cluster_near_duplicates(docs).collect(), key=lambda row: row.doc_id or 0
    ) == [
        (None, 26, None, 0),
        *((blank_id, 0, blank_id, 0) for blank_id in (1, 2, 3)),
        (4, 59_996, 4, 1),
        *[(5, 36, 5, 1)] * 2,
        (6, 58_996, 4, 1),
        (7, 26, 7, 0),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
    ]


def test_tie_break_on_equal_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (1, generate_text(1, 20), source) for source in ("blog", None, "news", "web")
    ]
    tags = create_map(lit("from"), "source")
    first, second = (
        drop_near_duplicates(
            documents(spark, ordered_rows).withColumn("row", tags)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        len(first) == 1
        and first == second
        and first[0].row == {"from": first[0].source}
    )


def test_deduplication_shuffles_texts_once(spark, small_dir, at_scale):
    plan = get_physical_plan(drop_near_duplicates(read_documents(spark, small_dir)))
    assert "Exchange hashpartitioning(doc_id" in plan
    assert "Exchange hashpartitioning(key_" not in plan


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
