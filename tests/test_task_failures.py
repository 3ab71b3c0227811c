"""Tests that results and row counts stay exact when tasks fail midway and are retried."""

from claimsieve import Screening
from claimsieve.reports.headline import priority_queue
from claimsieve.sources.tables import read_raw
from tests.support import assert_same_rows, run_reference_query


def test_priority_queue_matches_reference_after_task_retries(
    spark, awkward_dir, dying_writers
):
    queue_df = priority_queue(Screening(read_raw(spark, awkward_dir)).claims)
    assert_same_rows(
        queue_df, run_reference_query("report_priority_queue", awkward_dir)
    )
