"""Tests for reports and audits on small synthetic datasets with hand-calculated expected values."""

from datetime import date
from functools import cache
from hashlib import sha256

import pytest
from pytest import approx

from claimsieve.catalog import discover_queries
from claimsieve.history import screen_history
from claimsieve.reports import queries as reports
from tests.support import (
    at,
    claim,
    make_message,
    make_sample_claims,
    make_review,
    write_data_folder,
)

# Of the nine sample claims, claim 2 overlaps, 6 is a mismatch, and 5 violates the other three rules.
# Risk scores for providers 1 to 3 are below. Claim 5 has the largest residual, 145.5 over a baseline of 854.5.
EXPECTED_RISK = {1: 40, 2: 80, 3: 40 * 25 / 45 + 20}
EXPECTED_RESIDUAL_6 = (3 / 97) / (145.5 / 854.5)
EXPECTED_SCORE = {
    1: 0.06,
    2: 0.13,
    3: 0.06,
    4: 0.12,
    5: 0.77,
    6: 0.19 + EXPECTED_RESIDUAL_6 / 2,
}
EXPECTED_SCORE |= dict.fromkeys((7, 8, 9), 0.0015 * EXPECTED_RISK[3])

cached_screen_history = cache(screen_history)


def collect_query_rows(spark, data_dir, name):
    return sorted(
        map(tuple, discover_queries()[name](spark, data_dir).collect()), key=str
    )


def between(low, high, fraction):
    return approx(low + fraction * (high - low))


@pytest.fixture(scope="module")
def nine_dir(tmp_path_factory):
    locations = [
        ("01", "A"),
        ("01", "A"),
        ("01", None),
        ("01", None),
        *[(None, None)] * 5,
    ]
    birth_dates = ["19440102", "19440102", "19340201", "19240301", *[None] * 5]
    rows = [
        row
        | {
            "sp_state_code": state,
            "bene_county_cd": county,
            "bene_birth_dt": birth_date,
        }
        for row, (state, county), birth_date in zip(
            make_sample_claims(), locations, birth_dates
        )
    ]
    verdicts = [
        (5, False),
        (5, True),
        (5, None),
        (2, False),
        (1, True),
        (77, True),
        (6, None),
    ]
    reviews = [make_review(n, 0, *verdict) for n, verdict in enumerate(verdicts)]
    folder = tmp_path_factory.mktemp("nine")
    return write_data_folder(folder, claims_raw=rows, claim_reviews=reviews)


@pytest.fixture
def on_nine(spark, nine_dir, monkeypatch):
    monkeypatch.setattr(reports, "screen_history", cached_screen_history)
    return lambda name: collect_query_rows(spark, nine_dir, name)


@pytest.fixture
def on(spark, tmp_path):
    return lambda name, **tables: collect_query_rows(
        spark, write_data_folder(tmp_path, **tables), name
    )


def test_high_flag_rate_excludes_exactly_ninety_percent(on):
    rows = [claim(n, provider=1, plan=int(n == 0)) for n in range(10)]
    rows += [claim(n, provider=2, plan=int(n == 10)) for n in range(10, 21)]
    expected = (2, 11, approx(10 / 11), 40, 0, 10, 0, 0, 0)
    assert on("report_high_flag_providers", claims_raw=[*rows, claim(99)]) == [expected]


def test_risk_components_and_tied_ranks(on):
    cloned_claims = [
        row | claim(row["clm_id"] + 10, provider=4, patient="F")
        for row in make_sample_claims()[6:]
    ]
    tied_metrics = (
        approx(25 / 45),
        0,
        1,
        1,
        approx(EXPECTED_RISK[3]),
        approx(EXPECTED_RISK[3]),
        2,
        2,
    )
    assert on(
        "provider_risk_components", claims_raw=make_sample_claims() + cloned_claims
    ) == [
        (1, 0, 1, 0, 0, 40, 40, 4, 4),
        (2, 1, 1, 0, 0.5, 80, 90, 1, 1),
        (3, *tied_metrics),
        (4, *tied_metrics),
    ]


def test_rule_combinations(on_nine):
    unflagged_mean = sum(EXPECTED_SCORE[n] for n in (1, 3, 4, 7, 8, 9)) / 6
    assert on_nine("rule_combinations") == [
        (0, 0, 0, 0, 0, 6, 6 / 9, 230, 3, approx(unflagged_mean), 0),
        (0, 0, 1, 0, 0, 1, 1 / 9, 100, 1, approx(EXPECTED_SCORE[6]), 0),
        (0, 1, 0, 1, 1, 1, 1 / 9, 1000, 1, EXPECTED_SCORE[5], 1),
        (1, 0, 0, 0, 0, 1, 1 / 9, 20, 1, EXPECTED_SCORE[2], 0),
    ]


def test_top_claims_break_ties_by_id(on_nine):
    top_claims = {1: [5, 2, 1], 2: [6, 4], 3: [7, 8, 9]}
    expected = [
        (p, rank, n, approx(EXPECTED_SCORE[n]))
        for p in top_claims
        for rank, n in enumerate(top_claims[p], 1)
    ]
    assert [(*row[:3], row[5]) for row in on_nine("provider_top_claims")] == expected


def test_cutoff_sweep(on_nine):
    fractions = {900: 0.2, 950: 0.6, 990: 0.92, 995: 0.96, 999: 0.992}
    expected = [
        (n, between(EXPECTED_SCORE[6], EXPECTED_SCORE[5], fraction), 1, 1, 1000)
        for n, fraction in fractions.items()
    ]
    assert on_nine("priority_cutoff_sweep") == expected


def test_disabling_score_component_changes_priority_queue(on):
    rows = [
        claim(1, patient="A", provider=1, plan=0, pay=10, coinsurance=1),
        claim(2, patient="B", provider=1, plan=0, pay=10, coinsurance=1),
        claim(3, patient="C", provider=1, plan=1, pay=20, coinsurance=2),
    ]
    assert on("weight_sensitivity", claims_raw=rows) == [
        ("default", between(0.07, 0.5, 0.98), 1, 1, 0, 0),
        ("no_provider", between(0.07, 0.5, 0.98), 1, 1, 0, 0),
        ("no_residual", 0.07, 2, 0, 2, 1),
        ("no_rules", between(0, 0.5, 0.98), 1, 1, 0, 0),
    ]


def test_null_state_has_separate_priority_queue(on_nine):
    assert on_nine("priority_by_state") == [
        (
            2,
            "01",
            EXPECTED_SCORE[2],
            between(EXPECTED_SCORE[4], EXPECTED_SCORE[2], 0.97),
            True,
            False,
        ),
        (
            5,
            None,
            EXPECTED_SCORE[5],
            between(EXPECTED_SCORE[6], EXPECTED_SCORE[5], 0.96),
            True,
            True,
        ),
    ]


def test_audit_sample_is_reproducible(on):
    rows = [claim(n, patient=str(n), state="01" if n < 30 else None) for n in range(31)]
    sampled_ids = sorted(
        range(30), key=lambda n: sha256(f"audit:{n}".encode()).hexdigest()
    )[:25]
    expected = {(n, "01", True, rank, 30, 1.2) for rank, n in enumerate(sampled_ids, 1)}
    assert set(on("audit_sample", claims_raw=rows)) == expected | {
        (30, None, True, 1, 1, 1)
    }


def test_provider_hopping_uses_inclusive_thirty_day_window(on):
    visits = [
        ("A", 1, "20240101"),
        ("A", 2, "20240130"),
        ("A", 3, "20240131"),
        ("A", 4, None),
    ]
    visits += [("B", 1, "20240101"), ("B", 2, "20240131"), ("C", None, "20240101")]
    rows = [
        claim(n, patient=b, provider=p, start=d, pay=0)
        for n, (b, p, d) in enumerate(visits)
    ]
    assert on("beneficiary_profile", claims_raw=rows) == [
        ("A", 4, 4, 4, 0, 0.07, 4, 2),
        ("B", 2, 2, 2, 0, 0.07, 2, 1),
        ("C", 1, 1, 1, 0, 0.07, 0, 0),
    ]


def test_geography_rollup_distinguishes_null_codes_from_totals(on_nine):
    assert on_nine("geography_rollup") == [
        ("all", None, None, 9, 5, 3, 1350, 3, 1),
        ("county", "01", "A", 2, 1, 1, 30, 1, 0),
        ("county", "01", None, 2, 1, 2, 70, 0, 0),
        ("county", None, None, 5, 3, 3, 1250, 2, 1),
        ("state", "01", None, 4, 2, 2, 100, 1, 0),
        ("state", None, None, 5, 3, 3, 1250, 2, 1),
    ]


def test_patient_age_group_changes_on_birthday(on_nine):
    actual = [
        row
        for row in on_nine("patient_group_rates")
        if row[0] in ("age", "sp_chrnkidn")
    ]
    assert actual == [
        ("age", "65_74", 1, 1, 0, 0),
        ("age", "75_84", 1, 0, 0, 0),
        ("age", "85_plus", 1, 0, 0, 0),
        ("age", "under_65", 1, 0, 0, 0),
        ("age", None, 5, 0.4, 0.2, approx(9 / 5)),
        ("sp_chrnkidn", "absent", 7, 3 / 7, 1 / 7, approx(9 / 7)),
        ("sp_chrnkidn", "present", 2, 0, 0, 0),
    ]


def test_review_yield_uses_latest_non_null_verdict(on_nine):
    claim_5_metrics = (1, 1, 1, 1000, 1, 0.5)
    assert on_nine("review_yield") == [
        ("any_rule", 3, 2, 1, 1000, 0.5, 0.5),
        ("is_priority", *claim_5_metrics),
        ("rule_cov", *claim_5_metrics),
        ("rule_dup", 1, 1, 0, 0, 0, 0),
        ("rule_liability", *claim_5_metrics),
        ("rule_mismatch", 1, 0, 0, 0, None, 0),
        ("rule_upcode", *claim_5_metrics),
    ]


def test_quartiles_distinguish_flat_fee_from_missing_payment(on):
    rows = [*make_sample_claims()[:6], claim(7, procedure="X")]
    assert on("join_procedure_quartiles", claims_raw=rows)[4:] == [
        (5, "99213", 20, 40, 100),
        (6, "90935", 100, 100, None),
        (7, "X", None, None, None),
    ]


def test_scaling_preserves_null_residuals(on):
    scaled = dict(
        on(
            "scale_payment_residual",
            claims_raw=[*make_sample_claims(), claim(0, pay=5)],
        )
    )
    assert [scaled[n] for n in (0, 1, 5, 6)] == [
        None,
        0,
        1,
        approx(EXPECTED_RESIDUAL_6),
    ]


def test_column_profile(on):
    rows = [
        claim(1, patient="a", pay=-2),
        claim(1, patient="A", pay=3.5),
        claim(None, patient=""),
    ]
    actual = on("raw_column_profile", claims_raw=[*rows, claim(4, patient="😀é")])
    profile = {name: stats for name, *stats in actual}
    assert len(profile) == 43
    assert profile["clm_id"] == [1, 2, 1, 4, None]
    assert profile["desynpuf_id"] == [0, 4, None, None, 2]
    assert profile["line_nch_pmt_amt_1"] == [2, 2, -2, 3.5, None]
    assert profile["hcpcs_cd_1"] == [4, 0, None, None, None]


def test_date_validation_is_strict(on):
    day, next_day = "20240229", "20240301"
    rows = [
        claim(1, born=day, died=day, start=day, end=day),
        claim(2, born="0", died=day, start=next_day, end=day),
        claim(3, born=next_day, died="nan", start=day, end="20230229"),
    ]
    assert [row[:2] for row in on("claim_date_issues", claims_raw=rows)] == [
        (2, "after_death"),
        (2, "reversed"),
        (3, "before_birth"),
        (3, "unreadable_death"),
        (3, "unreadable_thru"),
    ]


def test_conflicts_ignore_nulls_and_break_ties_by_smallest_value(on):
    dates = [("b", "0"), ("a", "1"), (None, "1")]
    rows = [
        claim(n, patient="A", born=birth_date, died=death_date)
        for n, (birth_date, death_date) in enumerate(dates)
    ]
    rows += [claim(8, patient="B", born="a"), claim(9, patient="B")]
    assert on("beneficiary_conflicts", claims_raw=rows) == [
        ("A", "bene_birth_dt", 2, "a", 1, 1),
        ("A", "bene_death_dt", 2, "1", 2, 1),
    ]


def test_coercion_audit_assigns_one_outcome_per_value(on):
    csv_lines = ["clm_id,sp_chf", "1,2.0", "NA,1.5", "$5", ",2147483648", "1,2,surplus"]
    rows = [
        {"file_name": "a.csv", "line_no": n, "line_text": line}
        for n, line in enumerate(csv_lines, 1)
    ]
    outcomes = {
        name: counts for name, *counts in on("coercion_audit", claim_file_lines=rows)
    }
    assert len(outcomes) == 29
    assert (outcomes["clm_id"], outcomes["sp_chf"]) == ([0, 2, 1, 1], [1, 0, 1, 2])
    assert outcomes["sp_copd"] == [4, 0, 0, 0]


def test_duplicate_billing(on):
    service = {"patient": "A", "provider": 1, "procedure": "X", "start": "20240101"}
    rows = [
        claim(n, pay=payment, **service)
        for n, payment in enumerate([10, None, -3, 20], 1)
    ]
    other_procedures = {5: "x", 6: None, 7: None}
    rows += [
        claim(n, **service | {"procedure": code})
        for n, code in other_procedures.items()
    ]
    expected = ("A", 1, "X", date(2024, 1, 1), 4, 1, 27, 17)
    assert on("duplicate_billing", claims_raw=rows) == [expected]


def test_lift_at_threshold_is_not_a_mismatch(on):
    pairs = ["aX"] * 9 + ["aY", "bX"] + ["bY"] * 9
    rows = [claim(n, diagnosis=d, procedure=p, pay=1) for n, (d, p) in enumerate(pairs)]
    actual = on(
        "diagnosis_procedure_lift", claims_raw=[*rows, claim(99, diagnosis="a")]
    )
    assert actual[:2] == [
        ("a", "X", 9, 5, 1.8, False, 9),
        ("a", "Y", 1, 5, 0.2, False, 1),
    ]


def test_peer_prices_exclude_providers_own_payments(on_nine):
    assert on_nine("provider_peer_comparison") == [
        (1, 4, 1060, 160, 1060 / 160),
        (2, 1, 40, 265, approx(40 / 265)),
    ]


def test_monthly_trend_uses_six_calendar_month_lookback(on):
    days = ["20240105", "20240105", "20240131", "20240701", "20240801"]
    rows = [claim(n, provider=1, start=day, pay=2) for n, day in enumerate(days)]
    assert on("provider_monthly_trend", claims_raw=rows) == [
        (1, date(2024, 1, 1), 3, 6, 2, 0, None),
        (1, date(2024, 7, 1), 1, 2, 1, 3, 2),
        (1, date(2024, 8, 1), 1, 2, 1, 1, 6),
    ]


def test_years_are_screened_independently(on):
    rows = [
        claim(1, patient="A", provider=1, plan=0, start="20211231", end="20220105"),
        claim(2, patient="B", provider=2, plan=1, start="20210101"),
        claim(3, patient="A", provider=1, plan=1, start="20220101"),
        claim(4, patient="B", provider=2, plan=1, start="20230101"),
    ]
    assert on("provider_risk_by_year", claims_raw=rows) == [
        (1, 2021, 1, 1, 40, None),
        (1, 2022, 1, 0, 0, 40),
        (2, 2021, 1, 0, 0, None),
        (2, 2023, 1, 0, 0, None),
    ]


def test_version_history(on):
    feed = [
        make_message(2, 0, 7, pay=15),
        make_message(1, 0, 7, pay=10),
        make_message(3, 1, 7, True, pay=9),
    ]
    feed += [make_message(4, 2, 7, pay=5), feed[0], make_message(5, 0, None)]
    assert on("claim_version_history", claim_feed=feed) == [
        (1, 7, 1, at(0), at(0), False, False, 10, None),
        (2, 7, 2, at(0), at(1), False, False, 15, 5),
        (3, 7, 3, at(1), at(2), True, False, None, None),
        (4, 7, 4, at(2), None, False, True, 5, None),
    ]


def test_upcoding_excess_and_overlap_evidence(on_nine):
    assert on_nine("upcoding_excess") == [(1, "99213", 4, 1, 1000, 900)]
    day = date(2009, 1, 10)
    assert on_nine("overlap_evidence") == [(2, day, 1, day, 0, True, True)]


def test_hold_starts_after_third_fraud_verdict_and_ends_when_one_is_overturned(on):
    history = [
        claim(1, provider=5, pay=1),
        claim(2, provider=5),
        *[claim(3, provider=6)] * 2,
    ]
    feed = [
        make_message(0, 0, 3, provider=5, pay=10),
        make_message(1, 1, 3, provider=5, pay=99),
    ]
    feed += [
        make_message(2, 2, 8, provider=5),
        make_message(3, 4, 9, provider=5),
        make_message(4, 2, 9),
    ]
    reviews = [make_review(n, 1, n, True) for n in (1, 2, 3)]
    reviews += [make_review(4, 1.5, 1, None), make_review(5, 3, 3, False)]
    actual = on(
        "prepayment_holds",
        claims_raw=history,
        claim_feed=feed * 2,
        claim_reviews=reviews,
    )
    unreviewed = (0, 0, 0, False)
    held = (3, 3, 11, True)
    released = (3, 2, 1, False)
    assert [row[4:] for row in actual] == [
        unreviewed,
        unreviewed,
        held,
        released,
        unreviewed,
    ]


def test_flag_rate_significance_accounts_for_sample_size(on):
    counts_by_provider = {1: (8, 8), 2: (1, 1), 3: (1, 1), 4: (10, 0)}
    rows = [
        claim(100 * provider + n, provider=provider, plan=int(n >= flagged_count))
        for provider, (claim_count, flagged_count) in counts_by_provider.items()
        for n in range(claim_count)
    ]
    assert on("provider_flag_significance", claims_raw=[*rows, claim(0)]) == [
        (1, 8, 8, 4, approx(1 / 256), approx(4 / 256), True),
        (2, 1, 1, 0.5, approx(0.5), approx(2 / 3), False),
        (3, 1, 1, 0.5, approx(0.5), approx(2 / 3), False),
        (4, 10, 0, 5, 1, 1, False),
    ]


def test_rule_discovery_keeps_only_most_general_patterns(on):
    codes = ["aX"] * 3 + ["aY"] * 4 + ["bX"] * 4 + ["cZ"] * 3
    rows = [
        claim(n, plan=1, diagnosis=d, procedure=p) for n, (d, p) in enumerate(codes)
    ]
    reviews = [
        make_review(n, 0, n, pair in ("aX", "cZ")) for n, pair in enumerate(codes)
    ]
    rows += [
        claim(50, plan=1, diagnosis="c", pay=10, coinsurance=1),
        claim(51, diagnosis="c"),
    ]
    rule_metrics = (3, 3, 1, approx(14 / 6))
    assert on("rule_discovery", claims_raw=rows, claim_reviews=reviews) == [
        (None, "X", "a", None, None, 3, *rule_metrics, 0),
        (None, "Z", None, None, None, 3, *rule_metrics, 0),
        (None, None, "c", None, None, 4, *rule_metrics, 10),
    ]
