"""Tests for per-document text statistics and per-host boilerplate line removal."""

from pyspark.sql.functions import col, concat, concat_ws, lit, translate, when

from claimsieve.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    text_statistics,
)
from claimsieve.llm.queries import quality_verdicts
from tests.llm.corpus import (
    run_reference_query,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan


def test_statistics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "a b\v😀 <#>": (3, 7, 3, 0, 0),
        "x\n \nx\n \nx \nx": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e f - a b c d e f - A b": (16, 16, 0, 0, 14),
    }
    actual = (
        documents(spark, enumerate(cases)).select(text_statistics("text")).collect()
    )
    assert [tuple(row[0]) for row in actual] == list(cases.values())


def test_statistics_match_reference_sql_without_python_udfs(spark, small_dir):
    actual = quality_verdicts(spark, small_dir)
    expected = run_reference_query("text_statistics", small_dir, "documents")
    assert_same_rows(actual.select(expected.column_names), expected)
    assert not any(
        keyword in get_physical_plan(actual)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_docs(
    spark, either_route
):
    footer = "Page {} of our  Archive"
    legal = generate_text("legal", 50)
    rows = [
        (n, f"{generate_text(n, 40)}\n{footer.format(n)}\n\n{legal}", "a")
        for n in range(5)
    ]
    rows += [
        (
            5,
            f"{legal.upper()}\n{generate_text(5, 20)}\n{footer.format(12).lower()} ",
            "a",
        ),
        (6, f"{generate_text(6, 40)}\n{legal}", "b"),
    ]
    rows += [(10 + n, generate_text("copied", 30), "a") for n in range(30)]
    actual = {
        row.doc_id: row for row in apply_quality_rules(documents(spark, rows)).collect()
    }
    assert (actual[0].text, actual[0].n_removed_lines) == (
        f"{generate_text(0, 40)}\n",
        2,
    )
    assert (actual[5].text, actual[5].n_removed_words) == (generate_text(5, 20), 55)
    assert [actual[n].text for n in (6, 10)] == [rows[6][1], rows[7][1]]
    assert [n for n, row in actual.items() if not row.kept] == [5]


def test_line_removal_requires_exceeding_max_share_of_host(spark):
    rows = [
        (n, generate_text(n, 20) + "\nshared line" * (n < 6), None) for n in range(20)
    ]
    for share, n_removed in [(0.3, 0), (0.29, 6)]:
        thresholds = QualityThresholds(max_line_share=share)
        actual = apply_quality_rules(documents(spark, rows), limits=thresholds)
        assert (
            sum(collect_by_key(actual, "n_removed_lines", "doc_id").values())
            == n_removed
        )


def test_base_thresholds_use_strict_comparisons(spark):
    repeated = f"{generate_text(0, 5)} x {generate_text(0, 5)} "
    texts = [
        generate_text(1, 9),
        generate_text(2, 10),
        repeated + generate_text(3, 38),
        repeated + generate_text(4, 39),
    ]
    actual = apply_quality_rules(documents(spark, enumerate(texts)))
    assert collect_by_key(actual, "base_failed", "doc_id") == {
        0: True,
        1: False,
        2: True,
        3: False,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "kept", "n_words", "_removal", "line"
    )
    actual = sorted(
        apply_quality_rules(docs).collect(), key=lambda row: row.doc_id or 9
    )
    assert [
        (row.doc_id, row.text, row.source) for row in actual
    ] == make_edge_case_rows()
    assert [row.kept for row in actual] == [False] * 3 + [True] * 4
    assert {(row["_key"], row["_removal"]) for row in actual} == {("in the way",) * 2}
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_removes_line_in_hundreds_of_documents_regardless_of_host_size(spark):
    doc_id = col("id")
    passage = generate_text("passage", 15)
    unique_word = translate(doc_id.cast("string"), "0123456789", "abcdefghij")
    body = concat_ws(
        " ", *(concat(unique_word, lit(suffix)) for suffix in "klmnopqrstuv")
    )
    text = concat_ws(
        "\n",
        when(doc_id < 100, unique_word).otherwise(body),
        when(doc_id < 300, passage),
    )
    docs = (
        spark.range(60_000)
        .select(doc_id, text, lit("a"))
        .toDF("doc_id", "text", "source")
    )
    changed = (
        apply_quality_rules(docs).filter("n_removed_lines > 0 or not kept").collect()
    )
    assert {row.doc_id: row.kept for row in changed} == {
        n: n >= 100 for n in range(300)
    }
    assert not any(passage in row.text for row in changed)


def test_keeps_one_near_duplicate_per_group_with_only_boilerplate_removed(
    spark, either_route
):
    def make_near_duplicate(group, n):
        lines = [generate_text((group, i), 20).split() for i in range(6)]
        lines[n % 6][n // 6] = generate_text(n, 1)
        return "\n".join([*map(" ".join, lines), "a line of both groups"])

    texts = [make_near_duplicate(group, n) for group in "ab" for n in range(40)]
    texts += [generate_text(n, 30) for n in range(30)]
    docs = documents(
        spark, [(n, f"{text}\nour footer") for n, text in enumerate(texts)]
    )
    kept_texts = collect_by_key(
        apply_quality_rules(docs).filter("kept"), "text", "doc_id"
    )
    assert sorted(n // 40 for n in kept_texts) == [0, 1] + [2] * 30
    assert kept_texts == {n: texts[n] for n in kept_texts}
