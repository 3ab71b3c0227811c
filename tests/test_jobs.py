"""Tests for the batch jobs: published outputs, failure recovery and restarts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, raise_error, when

from claimsieve import Screening, Settings
from claimsieve.errors import DataQualityError, MissingInputError
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators import scratch
from claimsieve.plans import stages
from claimsieve.plans.corrections import merge_feed
from claimsieve.plans.cycle import run_cycle, scores_by_origin
from claimsieve.plans.dashboard import read_dashboard, refresh_dashboard
from claimsieve.plans.queries import rescreen_changes
from claimsieve.plans.screening_job import (
    compute_control_totals,
    read_published_claims,
    run_screening,
)
from claimsieve.quality.reconciliation import reconcile
from claimsieve.schemas import CLAIM_FEED, CLAIMS_RAW, CLAIMS_SCORED, PAYMENT, SCORE
from claimsieve.screening import scores
from claimsieve.screening.providers import scale_profiles, with_published_count
from claimsieve.session import session_settings
from claimsieve.sources.raw_table import RawTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    claim,
    run_reference_query,
    make_message,
    make_sample_claims,
    write_table,
)


@pytest.fixture
def raw_path(tmp_path):
    path = tmp_path / "raw.parquet"
    write_table(
        path, [*make_sample_claims(), claim(10), claim(10), claim(None)], CLAIMS_RAW
    )
    return path


@pytest.fixture
def run(spark, raw_path, warehouse):
    return lambda **options: run_screening(
        spark, str(raw_path), warehouse.location.path, **options
    )


def get_reuse_flags(reports):
    return [report.was_reused for report in reports]


def test_run_resumes_after_write_failure_without_data_loss(run, warehouse, monkeypatch):
    def fail_during_write(scored_df, _):
        failing_expr = when(col("clm_id") == 9, raise_error("executor lost")).otherwise(
            True
        )
        return scored_df.withColumn("is_priority", failing_expr)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(scores, "calibrate", fail_during_write)
        run()
    scored_table = warehouse["claims_scored"]
    assert collect_by_key(scored_table.read(), "is_priority") == dict.fromkeys(
        range(1, 10), False
    )
    with pytest.raises(DataQualityError, match="stopped before priority_calibrated"):
        read_published_claims(warehouse)
    original_version = warehouse["rule_flags"].current()

    reports = run()
    assert get_reuse_flags(reports) == [True, True, True, True, False]
    assert warehouse["rule_flags"].current() == original_version
    assert warehouse["quarantined_claims"].read().select("clm_id").collect() == [
        (10,),
        (10,),
    ]
    totals = collect_by_key(
        compute_control_totals(warehouse, reports), "control_total", "stage"
    )
    assert list(totals.values()) == pytest.approx([1350, 5, 162.222222, 1.610817, 1])
    assert get_reuse_flags(run()) == [True] * 5
    assert len(scored_table.superseded_paths()) == 2


def test_new_input_or_settings_rebuild_every_stage(run, raw_path):
    assert get_reuse_flags(run(last_stage="rule_flags")) == [False, False]
    stricter_options = {"last_stage": "rule_flags", "settings": Settings(rule_cap=3)}
    assert get_reuse_flags(run(**stricter_options)) == [False, False]
    write_table(raw_path, make_sample_claims()[:4], CLAIMS_RAW)
    assert [report[1:] for report in run(**stricter_options)] == [
        (False, 4),
        (False, 4),
    ]


def test_strict_mode_publishes_no_rows_on_duplicate_ids(run, warehouse):
    with pytest.raises(DataQualityError, match="repeated claim ids"):
        run(settings=Settings(strict=True))
    assert warehouse["quarantined_claims"].current() is None
    for name, schema in stages.STAGE_TABLES.items():
        assert (
            warehouse[name].read().schema == schema and warehouse[name].read().isEmpty()
        )


def test_input_is_validated_before_any_write(spark, tmp_path, warehouse):
    path = str(tmp_path / "other")
    with pytest.raises(MissingInputError):
        run_screening(spark, path, warehouse.location.path)
    spark.range(1).select(lit("1").alias("clm_id")).write.parquet(path)
    with pytest.raises(
        DataQualityError, match="desynpuf_id is missing.*clm_id is string"
    ):
        run_screening(spark, path, warehouse.location.path)
    assert not warehouse.location.exists()


def test_stage_with_invalid_keys_is_not_published(run, warehouse, monkeypatch):
    original_flag_claims = stages.flag_claims

    def flag_with_duplicate_ids(claims, settings):
        return original_flag_claims(claims, settings).withColumn(
            "clm_id", greatest("clm_id", lit(2))
        )

    monkeypatch.setattr(stages, "flag_claims", flag_with_duplicate_ids)
    with pytest.raises(DataQualityError, match="rule_flags"):
        run()
    assert warehouse["rule_flags"].read().isEmpty()
    clean_df = warehouse["claims_clean"].read()
    with pytest.raises(
        DataQualityError, match="9 values of clm_id are null or repeated"
    ):
        stages.write_stage_table(warehouse, "claims_clean", clean_df.union(clean_df))


def test_reconciliation_detects_modified_tables(spark, run, raw_path, warehouse):
    run()
    raw_df = spark.read.parquet(str(raw_path))
    outcomes = collect_by_key(reconcile(raw_df, warehouse), "n_rows", "outcome")
    assert outcomes == {
        "no_id": 1,
        "repeated_id": 2,
        "priority": 1,
        "flagged": 2,
        "clear": 6,
    }
    for name, expected_error in [
        ("provider_risk", "provider_risk counts"),
        ("quarantined_claims", "the raw table has"),
        ("rule_flags", "claim ids differ"),
    ]:
        warehouse[name].replace(warehouse[name].read().limit(1))
        with pytest.raises(DataQualityError, match=expected_error):
            reconcile(raw_df, warehouse)


def test_dashboard_refresh_drops_stale_month_partitions(table_of, warehouse):
    for rows in (make_sample_claims(), [make_sample_claims()[0], claim(2, pay=5)]):
        screening = Screening(table_of(rows))
        refresh_dashboard(screening.claims, screening.providers, warehouse)
    (table_dir,) = warehouse["dashboard_claims"].paths()
    assert len(list(Path(table_dir).glob("claim_month=*"))) == 2
    assert set(collect_by_key(warehouse["dashboard_claims"].read(), "claim_month")) == {
        1,
        2,
    }
    assert warehouse["report_kpis"].read().first()[:2] == (2, 15)
    assert (
        len({warehouse[name].published().tag for name in warehouse.location.names()})
        == 1
    )
    warehouse.replace_together(
        {"report_kpis": read_dashboard(warehouse)["report_kpis"]}
    )
    with pytest.raises(DataQualityError, match="different runs"):
        read_dashboard(warehouse)


def test_feed_merge_is_order_independent_and_idempotent(table_of, warehouse):
    history = [
        claim(1, pay=1),
        claim(2, pay=2),
        claim(2, pay=3),
        claim(3, pay=4),
        claim(None),
    ]
    older = [
        make_message(1, 0, 1, pay=10),
        make_message(2, 0, 2, pay=20),
        make_message(3, 0, 4, void=True),
    ]
    newer = [
        make_message(4, 1, 1, void=True),
        make_message(5, 0, 2, pay=21),
        make_message(6, 1, 4, pay=40),
    ]
    warehouse["claims_raw"].replace(table_of(history))
    for feed in (newer, older, older):
        merge_feed(table_of([*feed, make_message(7, 0, None)], CLAIM_FEED), warehouse)
        assert warehouse["claims_raw"].read().count() == 4
    assert collect_by_key(warehouse["claims_raw"].read(), PAYMENT) == {
        2: 21,
        3: 4,
        4: 40,
        None: None,
    }
    assert collect_by_key(warehouse["claims_raw"].read(), "msg_id") == {
        2: 5,
        3: None,
        4: 6,
        None: None,
    }
    assert warehouse["quarantined_messages"].read().count() == 1


def test_small_feed_does_not_rewrite_base_table_until_compaction(table_of, warehouse):
    raw_table = warehouse.raw
    history_df = table_of([claim(n, pay=1) for n in range(30)]).withColumn(
        "file_name", lit("a.csv")
    )
    base_version = raw_table.replace(history_df)
    feed_df = table_of(
        [make_message(2, 0, 0, pay=2), make_message(3, 0, 1, void=True)], CLAIM_FEED
    )
    for _ in range(2):
        merge_feed(feed_df, warehouse)
        assert raw_table.published() == base_version and list(
            raw_table.pending().values()
        ) == [2]
    with pytest.raises(DataQualityError, match="pending corrections"):
        raw_table.paths()
    merged_df = raw_table.read()
    assert collect_by_key(merged_df, "file_name") == dict.fromkeys(
        range(2, 30), "a.csv"
    ) | {0: None}

    raw_table.fold()
    assert_same_rows(warehouse.spark.read.parquet(*raw_table.paths()), merged_df)
    merge_feed(
        table_of([make_message(1, 0, 1), make_message(4, 0, 30)], CLAIM_FEED), warehouse
    )
    assert collect_by_key(raw_table.read(), PAYMENT) == dict.fromkeys(
        range(2, 30), 1
    ) | {0: 2, 30: None}
    raw_table.replace(history_df)
    assert_same_rows(raw_table.read(), history_df)


def test_cycle_recovers_from_failure_and_is_idempotent(
    tmp_path, table_of, warehouse, monkeypatch
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('clm_id\n3\n4\n5\n"cut\n')
    (input_dir / "b.csv").write_text("clm_id\n6\n")
    warehouse.raw.replace(table_of([claim(1), claim(2), claim(3), claim(4)]))
    messages = [
        make_message(1, 0, 4),
        make_message(2, 0, 6, void=True),
        make_message(3, 0, 7, void=True),
    ]
    feed_df = table_of(
        [*messages, make_message(4, 0, 2), make_message(5, 0, None)], CLAIM_FEED
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RawTable, "extend", lambda *_, **__: 1 / 0)
        run_cycle(warehouse, str(input_dir), feed_df)
    assert not any(get_reuse_flags(run_cycle(warehouse, str(input_dir), feed_df)))
    assert all(get_reuse_flags(run_cycle(warehouse, str(input_dir), feed_df)))
    (input_dir / "c.csv").write_text("clm_id\n7\n8\n")
    run_cycle(warehouse, str(input_dir), feed_df.limit(0))

    assert sorted(row[:4] for row in scores_by_origin(warehouse).collect()) == [
        (1, "history", None, None),
        (2, "feed", None, 4),
        (4, "feed", None, 1),
        (5, "file", "a.csv", None),
        (8, "file", "c.csv", None),
    ]
    quarantine_tables = (
        "rejected_records",
        "quarantined_messages",
        "quarantined_claims",
    )
    assert [warehouse[name].read().count() for name in quarantine_tables] == [1, 1, 2]


def test_cycle_with_large_feed_does_not_copy_tables_to_scratch(
    spark, tmp_path, table_of, warehouse, monkeypatch
):
    original_store = scratch.store
    stored_columns = set()

    def spy_store(df, path, **metrics):
        stored_columns.update(df.columns)
        return original_store(df, path, **metrics)

    monkeypatch.setattr(scratch, "store", spy_store)
    (tmp_path / "in").mkdir()
    warehouse.raw.replace(table_of([*make_sample_claims(), claim(1), claim(2)]))
    feed_df = table_of(
        [make_message(1, 0, 1, provider=1, pay=5), make_message(2, 0, 3, void=True)],
        CLAIM_FEED,
    )
    # A few ids fit under this broadcast threshold, but the stored messages do not.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        run_cycle(warehouse, str(tmp_path / "in"), feed_df)
        origins = collect_by_key(scores_by_origin(warehouse), "origin")
    assert warehouse.raw.pending()
    assert origins == {1: "feed"} | dict.fromkeys(range(4, 10), "history")
    assert_same_rows(
        warehouse["quarantined_claims"].read(),
        table_of([make_sample_claims()[1], claim(2)]),
    )
    assert not stored_columns & {"total_reimb", "origin"}


def test_replayed_feed_does_not_rewrite_messages(table_of, warehouse):
    warehouse.raw.replace(table_of(make_sample_claims()))
    for _ in range(2):
        merge_feed(
            table_of([make_message(1, 0, 1), make_message(2, 1, 1)], CLAIM_FEED),
            warehouse,
        )
    assert collect_by_key(warehouse.raw.messages().read(), "msg_id") == {1: 2}
    assert warehouse.raw.messages().table.superseded_paths() == []


def test_claim_count_overflowing_int32_is_null_only_in_published_output(
    spark, run, raw_path, warehouse, caplog
):
    schema = "claims_cnt long, unique_hcpcs_cnt int"
    profiles_df = scale_profiles(create_literal_df(spark, [(2**31, 1), (7, 2)], schema))
    assert "published claims_cnt is null" in caplog.text
    assert collect_by_key(
        with_published_count(profiles_df), "claims_cnt", "s_unique"
    ) == {0: None, 1: 7}

    run()
    provider_table = warehouse["provider_risk"]
    nulled_count = nullif(col("claims_cnt"), lit(4))
    provider_table.replace(provider_table.read().withColumn("claims_cnt", nulled_count))
    assert reconcile(spark.read.parquet(str(raw_path)), warehouse).count() == 5


def test_queue_changes_match_diff_of_two_screenings(spark, either_dir):
    corrected = run_reference_query("claims_upsert", either_dir)
    before, after = (
        {row["clm_id"]: row for row in screened.to_pylist()}
        for screened in (
            run_reference_query("priority_calibrated", either_dir),
            run_reference_query(
                "priority_calibrated", either_dir, claims_raw=corrected
            ),
        )
    )
    feed_ids = set(
        run_reference_query("winning_messages", either_dir)["clm_id"].to_pylist()
    )
    change_types = {
        (True, True): "stayed",
        (False, True): "entered",
        (True, False): "left",
    }
    expected = []
    for clm_id in sorted(before.keys() | after.keys()):
        versions = [rows_by_id.get(clm_id, {}) for rows_by_id in (before, after)]
        if change := change_types.get(
            tuple(row.get("is_priority", False) for row in versions)
        ):
            expected.append(
                (
                    clm_id,
                    change,
                    *(row.get(SCORE) for row in versions),
                    clm_id in feed_ids,
                )
            )
    actual = rescreen_changes(spark, either_dir)
    assert_same_rows(actual, create_literal_df(spark, expected, actual.schema.toDDL()))
