"""Tests for the toxicity classifier and co-trained quality model. Abusive text is synthetic."""

import pytest
from pyspark.sql.functions import col, concat, when

from claimsieve.functions.rows import create_literal_df
from claimsieve.llm.cotraining import CoTrainingConfig, score_quality
from claimsieve.llm.examples import sample_labelled_docs
from claimsieve.llm.queries import quality_scores, toxicity_scores
from claimsieve.llm.tables import read_labels, read_training_labels
from claimsieve.llm.toxicity import fit_toxicity, score_toxicity, untrained_model
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_by_key


def make_labels_df(spark, label_col, rows):
    return create_literal_df(spark, rows, f"doc_id long, {label_col} int")


def test_toxicity_is_scored_per_clause(spark):
    cases = {
        "You are an IDIOT!": (["insult"], 1),
        "I will kill you": (["threat"], 1),
        "Take out the trash. You may go.": (["insult untargeted"], 0),
        "Kill the process": (["threat untargeted"], 0),
        "You are not a stupid idiot.": (["insult negated"], 0),
        "I won't hurt you": (["threat negated"], 0),
        "No, you idiot": (["insult"], 1),
        "You are not a fool but you are a loser": (["insult negated", "insult"], 1),
        "She said you are a moron": (["insult reported"], 0),
        'The note read "Go. You moron"': (["insult reported"], 0),
        'An open " ends with its line\nyou moron': (["insult"], 1),
        "You are kind": ([], 0),
    }
    scored = score_toxicity(
        documents(spark, enumerate(cases)), untrained_model()
    ).collect()
    assert {
        r.text: ([c.pattern for c in r.clauses], r.predicted) for r in scored
    } == cases


def test_training_learns_new_stems_but_ignores_words_cooccurring_with_insults(spark):
    rows = [
        (n, f"{generate_text(n, 9)} snarg{generate_text(-n, 1)}. {generate_text(n, 3)}")
        for n in range(30)
    ]
    rows += [(30 + n, f"{generate_text(n, 9)} teapot. you idiot") for n in range(10)]
    rows += [(40 + n, f"{generate_text(n, 9)} you clown") for n in range(40)]
    labels = make_labels_df(spark, "toxic", [(n, int(n < 40)) for n, _ in rows])
    model = fit_toxicity(documents(spark, rows), labels)
    test_docs = documents(
        spark, enumerate(["what a snargle", "a teapot", "you clown", "you idiot"])
    )
    assert collect_by_key(score_toxicity(test_docs, model), "predicted", "doc_id") == {
        0: 1,
        1: 0,
        2: 0,
        3: 1,
    }


def test_toxicity_precision_and_recall_on_held_out_documents(spark, medium_dir):
    scored = toxicity_scores(spark, medium_dir)
    held_out = (
        scored.filter("held_out")
        .join(read_labels(spark, medium_dir), "doc_id")
        .toPandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.7 * held_out.toxic.sum()
        and true_positives >= 0.9 * held_out.predicted.sum()
    )
    training_ids = {
        row.doc_id for row in read_training_labels(spark, medium_dir).collect()
    }
    assert training_ids.isdisjoint(held_out.doc_id)


def test_toxicity_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "clauses", "toxic"
    )
    suffix = when(col("doc_id") == 4, " you scum").otherwise("")
    docs = docs.withColumn("text", concat("text", suffix))
    labels = make_labels_df(
        spark, "toxic", [(1, 1), (2, None), (None, 1), (5, 0), (5, 0)]
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 0, 0, 0]
    assert all(0 < row.score < 1 for row in scored)
    empty_docs = documents(spark, [])
    assert fit_toxicity(empty_docs, labels) == untrained_model()
    assert score_toxicity(empty_docs, untrained_model()).collect() == []


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n, "") for n in range(500)])
    labels = make_labels_df(spark, "toxic", [(n, n % 2) for n in range(500)])
    first, second = (
        sample_labelled_docs(docs, labels.repartition(n), "toxic", 40) for n in (1, 5)
    )
    assert first.count() == 40 and sorted(first.collect()) == sorted(second.collect())


def test_labelled_sample_deduplicates_ids_regardless_of_row_order(spark):
    rows = [(1, generate_text(n, 5)) for n in range(300)] + [(2, None), (2, None)]
    labels = make_labels_df(spark, "toxic", [(1, 1), (2, 0)])
    first, second = (
        sorted(
            sample_labelled_docs(
                documents(spark, ordered_rows), labels, "toxic", 2
            ).collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert [(row.doc_id, row.label) for row in first] == [
        (1, 1),
        (2, 0),
    ] and first == second


def test_quality_accuracy_and_brier_score_on_held_out_documents(spark, medium_dir):
    scored = quality_scores(spark, medium_dir).filter("held_out")
    held_out = scored.join(read_labels(spark, medium_dir), "doc_id").toPandas()
    assert (held_out.kept == held_out.quality).mean() >= 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04


def test_metadata_view_learns_unlabelled_sources_from_text_view_pseudo_labels(spark):
    def make_row(n, source):
        return (
            n,
            (
                generate_text(n, 40)
                if n % 2
                else generate_text(n, 27).upper().replace(" ", "$$$! ")
            ),
            source,
        )

    rows = [make_row(n, "mixed") for n in range(200)]
    rows += [make_row(n, "library" if n % 2 else "spam") for n in range(200, 400)]
    labels = make_labels_df(spark, "quality", [(n, n % 2) for n in range(200)])

    def compute_score_gap(rounds):
        config = CoTrainingConfig(rounds=rounds, pseudo_label_share=0.5)
        scores = score_quality(documents(spark, rows), labels, ["source"], config)
        metadata_scores = collect_by_key(scores, "metadata_score", "doc_id")
        return metadata_scores[201] - metadata_scores[200]

    assert compute_score_gap(rounds=0) == pytest.approx(0, abs=1e-6)
    assert compute_score_gap(rounds=2) > 0.5


def test_quality_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "content",
        "metadata",
        "score",
        "quality",
    )
    labels = make_labels_df(
        spark, "quality", [(1, 0), (2, None), (None, 1), (5, 1), (5, 0)]
    )
    scored = score_quality(docs, labels, plan=CoTrainingConfig(rounds=1)).collect()
    assert len(scored) == 7 and all(0 < row.score < 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id == 5}) == 1
    assert {row.score for row in score_quality(docs, labels.limit(0)).collect()} == {
        0.5
    }
    assert score_quality(documents(spark, []), labels).collect() == []
