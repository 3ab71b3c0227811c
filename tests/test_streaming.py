"""Tests for streaming jobs on late, duplicate and out-of-order input, with restarts between deliveries."""

import gzip
import os
import time
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from claimsieve import Screening
from claimsieve.errors import DataQualityError
from claimsieve.plans.corrections import merge_feed
from claimsieve.schemas import CLAIM_FEED, CLAIM_REVIEWS, PAYMENT, SCORE
from claimsieve.session import session_settings
from claimsieve.sources.deliveries import open_deliveries
from claimsieve.sources.warehouse import Warehouse
from claimsieve.streaming.feeds import read_feed_stream, read_reviews_stream
from claimsieve.streaming.ingest import FileIngest
from claimsieve.streaming.joins import ReviewMatches
from claimsieve.streaming.scoring import Baselines, ClaimScoring, RuleAlerts
from claimsieve.streaming.sinks import append_once, get_new_records
from claimsieve.streaming.totals import ProviderVelocity, StateTotals
from claimsieve.streaming.versions import CurrentClaims, OverlapFlags
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_message,
    make_sample_claims,
    get_physical_plan,
    make_review,
    write_table,
)


class StreamInputDirectory:
    """A streaming source directory that receives test rows as numbered Parquet files."""

    def __init__(self, folder: Path, schema):
        folder.mkdir()
        self.folder = folder
        self._schema = schema
        self._numbers = count()

    def land(self, *rows):
        write_table(
            self.folder / f"{next(self._numbers)}.parquet", list(rows), self._schema
        )


@pytest.fixture
def feed(tmp_path):
    return StreamInputDirectory(tmp_path / "feed", CLAIM_FEED)


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that writes messages to the feed and runs a job on all available input."""

    def run(job, *messages, inputs=()):
        if messages:
            feed.land(*messages)
        job.start(read_feed_stream(spark, str(feed.folder)), *inputs).awaitTermination()

    return run


def delete_last_commit(job):
    """Simulate a crash after the last batch is written but before its checkpoint commit."""
    commits_dir = Path(job.warehouse.location.path, "_checkpoints", job.name, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ]:
        file.unlink(missing_ok=True)


def test_each_file_is_ingested_once_using_its_own_header(tmp_path, warehouse):
    folder = tmp_path / "in"
    job = FileIngest(warehouse)
    folder.mkdir()
    (folder / "a.csv").write_text('clm_id,hcpcs_cd_1\n1,A\n1,A\n2,"cut\n')
    (folder / "b.CSV").write_text("HCPCS_CD_1,CLM_ID\nB,3\n")
    (folder / "c.csv.uploading").write_text("clm_id\n4\n")
    job.start(str(folder)).awaitTermination()
    delete_last_commit(job)
    (folder / "c.csv.uploading").rename(folder / "c.csv")
    job.start(str(folder)).awaitTermination()
    actual = sorted(job.read().select("file_name", "clm_id", "hcpcs_cd_1").collect())
    assert actual == [
        ("a.csv", 1, "A"),
        ("a.csv", 1, "A"),
        ("b.CSV", 3, "B"),
        ("c.csv", 4, None),
    ]
    rejected_df = warehouse["rejected_records"].read().select("file_name", "reason")
    assert rejected_df.collect() == [("a.csv", "broken_quoting")]


def test_current_claims_reflect_latest_message(warehouse, deliver):
    job = CurrentClaims(warehouse)
    null_key_message = make_message(9, 0, None)
    deliver(
        job,
        make_message(1, 5, 1, pay=10),
        make_message(2, 5, 2, pay=20),
        make_message(3, 5, 3, True),
        null_key_message,
    )
    assert collect_by_key(job.read(), PAYMENT) == {1: 10, 2: 20}
    deliver(
        job,
        make_message(4, 4, 1, pay=11),
        make_message(5, 5, 2, True),
        make_message(6, 4, 3, pay=30),
        null_key_message,
    )
    assert collect_by_key(job.read(), PAYMENT) == {1: 10}
    delete_last_commit(job)
    deliver(job, make_message(2, 5, 2, pay=20), make_message(7, 6, 3))
    assert collect_by_key(job.read(), PAYMENT) == {1: 10, 3: None}
    assert job.read_quarantine().select("msg_id").collect() == [(9,)]


def test_overlap_flags_are_updated_for_adjacent_claims(warehouse, deliver):
    def make_stay(msg_id, clm_id, start_day, end_day, patient=None):
        dates = {"start": f"202501{start_day:02d}", "end": f"202501{end_day:02d}"}
        return make_message(msg_id, msg_id, clm_id, patient=patient, **dates)

    def collect_flags():
        return sorted(job.read().collect())

    job = OverlapFlags(warehouse)
    deliver(job, make_stay(2, 20, 10, 11), make_stay(3, 30, 11, 12))
    assert collect_flags() == [(20, None, False), (30, 20, True)]
    deliver(job, make_stay(1, 10, 1, 10))
    assert collect_flags() == [(10, None, False), (20, 10, True), (30, 20, True)]
    deliver(job, make_stay(4, 20, 10, 11, patient="someone else"))
    assert collect_flags() == [(10, None, False), (20, None, False), (30, 10, False)]
    delete_last_commit(job)
    deliver(job, make_message(5, 5, 10, void=True), make_stay(2, 20, 10, 11))
    assert collect_flags() == [(20, None, False), (30, None, False)]


def test_alerts_and_scores_use_saved_baselines(spark, table_of, warehouse, deliver):
    Baselines.of(Screening(table_of(make_sample_claims()))).save(warehouse)
    baselines = Baselines.load(warehouse)
    common_fields = {"procedure": "99213", "plan": 12, "coinsurance": 20}
    messages = [
        make_message(1, 0, 1, provider=2, pay=50, **common_fields),
        make_message(2, 0, 2, provider=2, pay=5000, **common_fields),
        make_message(3, 0, 3, provider=77, pay="100.01", **common_fields),
        make_message(4, 0, 4, void=True),
        make_message(5, 0, None),
    ]
    alerts = RuleAlerts(warehouse)
    scoring = ClaimScoring(warehouse)
    for batch, threshold in [(messages[:2], "10m"), (messages, "-1")]:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            deliver(alerts, *batch, inputs=[baselines.fences])
            deliver(scoring, inputs=[baselines])
        delete_last_commit(alerts)
        delete_last_commit(scoring)
    assert collect_by_key(alerts.read(), "rule_count", "msg_id") == {2: 2, 3: 1}
    assert collect_by_key(scoring.read(), SCORE, "msg_id") == {
        1: 0.12,
        2: 0.76,
        3: 0.07,
    }
    assert collect_by_key(scoring.read(), "is_priority", "msg_id") == {
        1: False,
        2: True,
        3: False,
    }
    assert collect_by_key(scoring.read(), "known_provider", "msg_id") == {
        1: True,
        2: True,
        3: False,
    }


def test_late_messages_are_aggregated_by_event_date(warehouse, deliver):
    job = StateTotals(warehouse)
    first_message = make_message(1, 23, 1, delay=24, pay=1)
    deliver(
        job,
        first_message,
        make_message(2, 2000, 2, state="05"),
        make_message(3, 0, 3, void=True),
    )
    delete_last_commit(job)
    deliver(job, first_message, make_message(4, 0, None, delay=24.001, pay=2))
    assert sorted(job.read().collect()) == [
        (date(2025, 1, 1), None, 1, 1, 1, 2),
        (date(2025, 3, 25), "05", 1, 0, 0, 0),
    ]


def test_velocity_counts_each_message_in_seven_sliding_windows(warehouse, deliver):
    job = ProviderVelocity(warehouse)
    burst = [make_message(n, 24 * 5 + n, n, provider=1, pay=n) for n in range(4)]
    deliver(job, *burst, make_message(8, 2000, 8, provider=1))
    assert job.read().isEmpty()
    deliver(job, *burst, make_message(9, 0, None, provider=1))
    window_starts = [date(2025, 1, 1) - timedelta(days) for days in (1, 0)]
    assert sorted(job.read().collect()) == [
        (1, start, 5, 6, 3) for start in window_starts
    ]


def test_reviews_match_regardless_of_arrival_order(spark, tmp_path, warehouse, deliver):
    job = ReviewMatches(warehouse)
    reviews = StreamInputDirectory(tmp_path / "reviews", CLAIM_REVIEWS)
    inputs = [read_reviews_stream(spark, str(reviews.folder))]
    sent_hour = 1500
    reviews.land(
        make_review(1, sent_hour + 720, 1, True),
        make_review(2, sent_hour + 720.001, 1, False),
    )
    deliver(
        job,
        make_message(2, sent_hour, 2),
        make_message(3, sent_hour, 2, void=True),
        inputs=inputs,
    )
    delete_last_commit(job)
    reviews.land(
        make_review(3, sent_hour, 2, None), make_review(4, sent_hour - 1, 2, True)
    )
    deliver(
        job, make_message(1, sent_hour, 1), make_message(2, sent_hour, 2), inputs=inputs
    )
    actual_df = job.read().select("msg_id", "review_id", "is_fraud", "hours_to_review")
    assert sorted(actual_df.collect()) == [(1, 1, True, 720), (2, 3, None, 0)]


def test_file_with_old_modification_time_is_not_skipped(feed, warehouse, deliver):
    job = CurrentClaims(warehouse)
    deliver(job, make_message(1, 0, 1))
    feed.land(make_message(2, 0, 2))
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(feed.folder / "1.parquet", (last_year, last_year))
    deliver(job)
    assert collect_by_key(job.read(), "msg_id") == {1: 1, 2: 2}


def test_stream_accepts_and_rejects_same_files_as_batch_load(
    spark, tmp_path, warehouse
):
    folder = tmp_path / "in"
    job = FileIngest(warehouse)
    folder.mkdir()
    (folder / "a.txt").write_text("clm_id\n1\n")
    (folder / "b.csv.gz").write_bytes(gzip.compress(b"clm_id\n2\n3\n"))
    (folder / "c.csv.part").write_text("clm_id\n4\n")
    write_table(folder / "d.PARQUET", [make_message(1, 0, 5)], CLAIM_FEED)
    job.start(str(folder)).awaitTermination()
    with open_deliveries(spark, str(folder)) as deliveries:
        assert_same_rows(job.read(), deliveries.records().drop("line_no"))
    assert job.read().count() == 3
    (folder / "_late.csv").write_text("clm_id\n6\n")
    with pytest.raises(DataQualityError, match="_late.csv"):
        job.start(str(folder))


def test_batch_replay_after_merge_is_idempotent(tmp_path, table_of, warehouse):
    folder = tmp_path / "in"
    job = FileIngest(warehouse)
    folder.mkdir()
    (folder / "a.csv").write_text("clm_id\n1\n2\n")
    job.start(str(folder)).awaitTermination()
    merge_feed(table_of([make_message(9, 0, 2)], CLAIM_FEED), warehouse)
    delete_last_commit(job)
    (folder / "b.csv").write_text("clm_id\n3\n")
    job.start(str(folder)).awaitTermination()
    actual = sorted(job.read().select("clm_id", "file_name", "msg_id").collect())
    assert actual == [(1, "a.csv", None), (2, None, 9), (3, "b.csv", None)]


def test_redelivered_messages_are_deduplicated_in_every_stream(
    spark, tmp_path, table_of, warehouse, deliver
):
    baselines = Baselines.of(Screening(table_of(make_sample_claims())))
    reviews = StreamInputDirectory(tmp_path / "reviews", CLAIM_REVIEWS)
    reviews.land(*(make_review(n, 1, n, True) for n in range(5)))
    inputs_by_job = {
        RuleAlerts: [baselines.fences],
        ClaimScoring: [baselines],
        ReviewMatches: [read_reviews_stream(spark, str(reviews.folder))],
    }
    velocity = ProviderVelocity(warehouse)
    for n_messages in (3, 5):
        deliver(
            velocity, *(make_message(n, 0, n, provider=1) for n in range(n_messages))
        )
        for job_class, job_inputs in inputs_by_job.items():
            deliver(job_class(warehouse), inputs=job_inputs)
    assert [row.messages for row in velocity.read().collect()] == [5] * 7
    for job_class in inputs_by_job:
        assert collect_by_key(job_class(warehouse).read(), "msg_id") == {
            n: n for n in range(5)
        }


@pytest.mark.parametrize("job", [CurrentClaims, OverlapFlags])
def test_results_are_independent_of_micro_batch_size(
    spark, tmp_path, feed, warehouse, job
):
    messages = generate_edge_case_tables()["claim_feed"]
    feed.land(*messages[:480])
    for start in range(480, len(messages), 10):
        feed.land(*messages[start : start + 10])
    single_batch_job = job(warehouse)
    multi_batch_job = job(Warehouse(spark, str(tmp_path / "other")))
    single_batch_job.start(read_feed_stream(spark, str(feed.folder))).awaitTermination()
    query = multi_batch_job.start(
        read_feed_stream(spark, str(feed.folder), batch_bytes=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 18
    assert_same_rows(multi_batch_job.read(), single_batch_job.read())


def test_duplicates_are_partially_aggregated_before_shuffle(
    spark, feed, warehouse, deliver
):
    job = StateTotals(warehouse)
    deliver(job, *[make_message(1, 0, 1)] * 5000, make_message(2, 0, 2))
    assert job.read().first().on_time == 2
    plan = get_physical_plan(
        get_new_records(spark.read.parquet(str(feed.folder)), warehouse["new"])
    )
    assert "Aggregate" in plan.partition("Exchange")[2] and "Arrow" not in plan


def test_deduplication_lookup_pushes_down_batch_id_range(spark, warehouse):
    warehouse["seen"].replace(spark.range(1000).toDF("msg_id"))
    new_df = get_new_records(spark.range(998, 1002).toDF("msg_id"), warehouse["seen"])
    assert "GreaterThanOrEqual(msg_id,998)" in get_physical_plan(new_df)
    assert sorted(new_df.collect()) == [(1000,), (1001,)]


def test_append_once_is_idempotent_and_compacts_small_batches(spark, warehouse):
    table = warehouse["t"]
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        append_once(
            table, spark.range(batch_id, batch_id + 1), batch_id, max_small_batches=2
        )
        assert len(table.paths()) <= 2
    assert_same_rows(table.read(), spark.range(5))
