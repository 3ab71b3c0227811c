"""Tests that warehouse queries reuse published stage tables only while they are up to date."""

import pytest

from claimsieve.errors import MissingInputError
from claimsieve.history import read_claims, screen_history
from claimsieve.plans.screening_job import run_screening
from claimsieve.reports.queries import report_priority_queue
from claimsieve.schemas import PAYMENT
from claimsieve.screening.run import ResumedScreening
from claimsieve.sources.tables import read_raw
from tests.support import assert_same_rows, collect_by_key, claim, run_reference_query


def screen(warehouse, raw_df):
    warehouse["claims_raw"].replace(raw_df)
    paths = warehouse["claims_raw"].paths()
    root = warehouse.location.path
    run_screening(warehouse.spark, paths, root, last_stage="rule_flags")
    return root


def test_results_from_published_stages_match_reference_sql(
    spark, awkward_dir, warehouse
):
    root = screen(warehouse, read_raw(spark, awkward_dir))
    assert isinstance(screen_history(spark, root), ResumedScreening)
    queue_df = report_priority_queue(spark, root)
    assert_same_rows(
        queue_df, run_reference_query("report_priority_queue", awkward_dir)
    )
    ages_df = read_claims(spark, root, "age")
    assert all("/claims_clean/" in file for file in ages_df.inputFiles())
    assert_same_rows(ages_df, run_reference_query("patient_age", awkward_dir))


def test_stages_are_not_reused_when_stale_or_missing_a_column(
    spark, table_of, warehouse
):
    root = screen(warehouse, table_of([claim(1, pay=1, sp_chf=2)]))
    assert collect_by_key(read_claims(spark, root, "sp_chf"), "sp_chf") == {1: 2}
    warehouse["claims_raw"].replace(table_of([claim(1, pay=2)]))
    assert collect_by_key(read_claims(spark, root, PAYMENT), PAYMENT) == {1: 2}
    assert collect_by_key(screen_history(spark, root).flagged, PAYMENT) == {1: 2}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="has no table claims_raw"):
        read_claims(spark, str(tmp_path))
