"""Tests for investigations and reports against hand-computed results. All claims are synthetic."""

import math
from datetime import date
from decimal import Decimal

from pytest import approx

from claimsieve.functions.rows import create_literal_df
from claimsieve.investigations import queries as investigations
from claimsieve.network.queries import patient_handoffs
from claimsieve.operators import ordered
from claimsieve.quality.queries import feed_drift
from claimsieve.reports.verdicts import estimate_exposure, measure_separation
from claimsieve.schemas import CLAIM_REVIEWS, PAYMENT, SCORE
from tests.support import (
    collect_by_key,
    claim,
    make_message,
    make_review,
    write_data_folder,
)


def make_numbered_claims(cases):
    return [claim(clm_id, **case) for clm_id, case in enumerate(cases, 1)]


def format_january_date(day):
    return f"202401{day:02d}"


def test_short_claim_masks_overlap_and_adjacent_day_starts_new_episode(spark, tmp_path):
    periods = [(1, 20), (2, 3), (10, 21), (22, 22)]
    rows = make_numbered_claims(
        {
            "patient": "A",
            "diagnosis": "401",
            "start": format_january_date(start),
            "end": format_january_date(end),
        }
        for start, end in periods
    )
    data_dir = write_data_folder(tmp_path, claims_raw=rows)
    overlaps_df = investigations.hidden_overlaps(spark, data_dir)
    assert collect_by_key(overlaps_df, "is_hidden") == {2: False, 3: True}
    episodes = collect_by_key(
        investigations.care_episodes(spark, data_dir), "claims", "episode_end"
    )
    assert episodes == {date(2024, 1, 21): 3, date(2024, 1, 22): 1}


def test_only_overlapping_claims_are_sorted_twice(spark, tmp_path, monkeypatch):
    periods = [(1, 1), (2, 9), (3, 3), (9, 10), *((day, day) for day in range(11, 31))]
    rows = make_numbered_claims(
        {
            "patient": "A",
            "diagnosis": "401",
            "start": format_january_date(start),
            "end": format_january_date(end),
        }
        for start, end in periods
    )
    original_walk_windows = ordered._walk_windows
    sorted_counts = []

    def spy_walk_windows(keys, df, order, **aggregations):
        sorted_counts.append(df.select("clm_id").distinct().count())
        return original_walk_windows(keys, df, order, **aggregations)

    monkeypatch.setattr(ordered, "_walk_windows", spy_walk_windows)
    overlaps_df = investigations.hidden_overlaps(
        spark, write_data_folder(tmp_path, claims_raw=rows)
    )
    assert sorted(overlaps_df.collect()) == [
        (3, 1, 2, date(2024, 1, 9), False),
        (4, 1, 2, date(2024, 1, 9), True),
    ]
    assert sorted_counts == [24, 3]


def test_iterative_detection_finds_outlier_masked_by_larger_one(spark, tmp_path):
    payments = [10, 20, 30, 40, 150, 10_000]
    rows = make_numbered_claims({"procedure": "A", "pay": pay} for pay in payments)
    outliers_df = investigations.iterative_upcoding_outliers(
        spark, write_data_folder(tmp_path, claims_raw=rows)
    )
    assert sorted(outliers_df.collect()) == [
        (5, "A", 150, 2, 100),
        (6, "A", 10_000, 1, 422.5),
    ]


def test_high_volume_days_compare_distinct_patients_to_provider_baseline(
    spark, tmp_path
):
    visits = {
        1: {1: "A", 2: "B", 3: "AAAAAA", 4: "ABCDE"},
        2: {1: "ABCDE", 2: "ABCDEF"},
    }
    rows = make_numbered_claims(
        {"provider": provider, "start": format_january_date(day), "patient": patient}
        for provider in visits
        for day, patients in visits[provider].items()
        for patient in patients
    )
    high_volume_df = investigations.provider_high_volume_days(
        spark, write_data_folder(tmp_path, claims_raw=rows)
    )
    assert high_volume_df.collect() == [(1, date(2024, 1, 4), 5, 5, 0, 1)]


def test_revisions_are_attributed_to_provider_of_previous_version(spark, tmp_path):
    original = make_message(1, 0, 1, provider=7, procedure="A", pay=10)
    feed = [
        original,
        original,
        make_message(2, 1, 1, provider=8, procedure="B", pay="25.50"),
    ]
    feed += [make_message(3, 2, 1, void=True), make_message(4, 0, 2, provider=7)]
    actual = investigations.provider_rebilling(
        spark, write_data_folder(tmp_path, claim_feed=feed)
    )
    assert sorted(actual.collect()) == [
        (7, 2, 0, 1, 1, 1, Decimal("15.50")),
        (8, 1, 1, 0, 0, 0, 0),
    ]


def test_handoff_requires_consecutive_claims_within_a_week(spark, tmp_path):
    visits = {"A": [(1, 1), (2, 2)], "B": [(1, 1), (2, 8)], "C": [(1, 1), (2, 1)]}
    visits |= {"too late": [(1, 1), (2, 9)], "detour": [(1, 1), (3, 2), (2, 3)]}
    rows = make_numbered_claims(
        {
            "patient": patient,
            "provider": provider,
            "start": format_january_date(day),
            "pay": 10,
        }
        for patient in visits
        for provider, day in visits[patient]
    )
    actual = patient_handoffs(spark, write_data_folder(tmp_path, claims_raw=rows))
    assert actual.collect() == [(1, 2, 3, 3, 30, 0.75)]


def test_drift_is_reported_only_for_shifted_feature(spark, tmp_path):
    history = make_numbered_claims([{"pay": 10}] * 9)
    feed = [make_message(n, 0, 100 + n, pay=5000) for n in range(9)] + [
        make_message(9, 0, 1, void=True)
    ]
    drift_df = feed_drift(
        spark, write_data_folder(tmp_path, claims_raw=history, claim_feed=feed)
    )
    psi_by_feature = collect_by_key(drift_df, "stability_index", "feature")
    assert psi_by_feature.pop("payment") == approx(2 * 0.9 * math.log(19))
    assert set(psi_by_feature.values()) == {0}


def test_auc_counts_ties_as_half(spark, table_of):
    rows = [
        (1, 0.9, 0, 0.2, 0.1),
        (2, 0.5, 0, 0.2, 0.2),
        (3, 0.1, 0, 0, 0.3),
        (4, 1, 1, 1, 1),
    ]
    schema = (
        f"clm_id long, {SCORE} double, s_resid double, s_rules double, s_prisk double"
    )
    reviews_df = table_of(
        [make_review(n, 0, n, n == 1) for n in (1, 2, 3)], CLAIM_REVIEWS
    )
    actual = measure_separation(create_literal_df(spark, rows, schema), reviews_df)
    auc_by_signal = collect_by_key(actual, "area_under_curve", "signal")
    assert auc_by_signal == {SCORE: 1, "s_resid": 0.5, "s_rules": 0.75, "s_prisk": 0}


def test_review_outcomes_are_extrapolated_only_within_their_stratum(spark, table_of):
    rows = [(n, 1, True, 100) for n in range(8)] + [(8, 0, False, 100)]
    schema = (
        f"clm_id long, rule_count int, is_priority boolean, {PAYMENT} decimal(18,2)"
    )
    reviews_df = table_of(
        [make_review(0, 0, 0, True), make_review(1, 0, 1, False)], CLAIM_REVIEWS
    )
    assert sorted(
        estimate_exposure(create_literal_df(spark, rows, schema), reviews_df).collect()
    ) == [
        (0, False, 1, 100, 0, 0, None, None, None),
        (1, True, 8, 800, 2, 1, 4, 400, approx(math.sqrt(8 * 6 * 5000 / 2))),
    ]
