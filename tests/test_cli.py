"""Tests for the CLI's query, describe and screen commands."""

import shutil

import pytest

from claimsieve.cli import main
from tests.support import assert_same_rows, run_reference_query


def test_query_saves_result_as_parquet(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert main(["query", small_dir, "key_violations", "--save", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_query("key_violations", small_dir),
    )


def test_query_persists_intermediate_tables_to_warehouse(spark, small_dir, warehouse):
    warehouse_args = ["--warehouse", warehouse.location.path]
    assert main(["query", small_dir, "approx_patient_rollup", *warehouse_args]) == 0
    assert warehouse["patient_summaries"].published().n_rows > 0


def test_describe_covers_queries_and_streams(capsys):
    assert main(["describe"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"fraud_screening", "provider_rings", "rule_alerts"} <= listed_names
    assert main(["describe", "provider_rings"]) == 0
    assert "five patients" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["screen", str(tmp_path)]) == 1
    assert "No table has been published" in capsys.readouterr().err


@pytest.mark.parametrize("text", ["99", "high"])
def test_rejects_invalid_percentile_during_argument_parsing(capsys, text):
    with pytest.raises(SystemExit):
        main(["screen", "unused", "--priority-percentile", text])
    assert "not a number from 0 to 1" in capsys.readouterr().err
