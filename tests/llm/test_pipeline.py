"""Tests that each pipeline stage's output feeds the next. The toxic sentence is synthetic."""

from collections import Counter

import corpus_pipeline
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import snapshot
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def write_data_folder(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    empty_labels_df = create_literal_df(
        spark, [], "doc_id long, quality int, toxic int"
    )
    empty_labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_handles_synthetic_and_edge_case_rows(spark, tmp_path):
    rows = [
        (10 + n, f"{generate_text(n, 200)}\nAll rights reserved", "news")
        for n in range(8)
    ]
    rows += [(20, f"{generate_text(20, 50)}. You are a moron."), (21, "spam " * 50)]
    rows += [(22, generate_text(0, 195), "blog"), *make_edge_case_rows()]
    data_dir = write_data_folder(spark, tmp_path, rows)
    docs = documents(spark, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = snapshot(
            stage(spark, add_conflicting_columns(docs, "kept", "predicted"), data_dir)
        )
        outputs[name] = docs.collect()

    ids = [{row[0] for row in stage_rows} for stage_rows in (rows, *outputs.values())]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [{20}, {1, 2, 3, 21}, {22}, set(), set()]
    assert [row.doc_id for row in outputs["near_duplicates"]].count(5) == 1
    mixed_tokens, packed_tokens = Counter(), Counter()
    for row in outputs["mixing"]:
        assert "rights" not in row.text and row.n_chars == len(row.text)
        mixed_tokens[row.doc_id] += len(row.text.split())
    for chunk in outputs["packing"]:
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == mixed_tokens and mixed_tokens.total() == 1.5 * (
        8 * 200 + 60_000 + 40 + 30
    )


def test_task_retries_produce_identical_sequences(spark, tmp_path, request):
    rows = [
        (n, generate_text(n % 25, 100 + n // 25), f"source {n % 3}") for n in range(40)
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    baseline = Counter(corpus_pipeline.run(spark, data_dir).collect())
    request.getfixturevalue("dying_writers")
    assert (
        baseline and Counter(corpus_pipeline.run(spark, data_dir).collect()) == baseline
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
