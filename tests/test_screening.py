"""Tests for features, rules and scores against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc
from pytest import approx

from claimsieve import Screening, Settings
from claimsieve.errors import DataQualityError
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import snapshot
from claimsieve.schemas import PAYMENT, PROVIDER, RULES, SCORE
from claimsieve.screening import scores
from claimsieve.screening.features import FEATURES, select_claim_features
from claimsieve.screening.rules import flag_claims, with_flags
from claimsieve.sources.tables import read_raw
from tests.support import assert_same_rows, collect_by_key, claim, make_sample_claims


@pytest.fixture
def column_of(table_of):
    """Return a function that computes a feature or flag for claims numbered in input order."""

    def compute_column(name, *cases):
        raw = table_of([claim(clm_id, **case) for clm_id, case in enumerate(cases)])
        claims = select_claim_features(raw, *FEATURES)
        values_by_id = collect_by_key(
            flag_claims(claims) if name in RULES else claims, name
        )
        return [values_by_id[clm_id] for clm_id in range(len(cases))]

    return compute_column


def test_drops_all_rows_with_duplicate_or_null_claim_ids(table_of):
    raw = table_of(
        [claim(1), claim(2), claim(2), claim(3, pay=1), claim(3, pay=2), claim(None)]
    )
    assert [row.clm_id for row in select_claim_features(raw).collect()] == [1]


def test_parses_only_valid_ascii_yyyymmdd_dates(column_of):
    valid = {"20090101": date(2009, 1, 1), "20240229": date(2024, 2, 29)}
    valid |= {"15821010": date(1582, 10, 10), "00010101": date(1, 1, 1)}
    invalid = [
        "0",
        "nan",
        "20090230",
        "20230229",
        "2009011",
        "200901011",
        " 2009010",
        "20090101\n",
    ]
    invalid += [
        "2009-1-1",
        "２００９０１０１",
        "00000101",
        "20091301",
        "+0090101",
        "",
        None,
    ]
    result = column_of("clm_from_dt", *({"start": text} for text in [*valid, *invalid]))
    assert result == [*valid.values(), *[None] * len(invalid)]


def test_age_truncates_to_whole_years_toward_zero(column_of):
    cases = {
        ("19400229", "20090228"): 68,
        ("19400229", "20090301"): 69,
        ("19400229", "20080229"): 68,
        ("20240615", "20230616"): 0,
        ("20240615", "20230615"): -1,
        ("0", "20230615"): None,
    }
    result = column_of(
        "age", *({"born": born, "start": start} for born, start in cases)
    )
    assert result == list(cases.values())


def test_length_of_stay_is_never_negative_or_null(column_of):
    ends = ["20090101", "20081231", None, "20090110"]
    assert column_of("los_days", *({"start": "20090101", "end": e} for e in ends)) == [
        0,
        0,
        0,
        9,
    ]


def test_coalesced_features_fall_back_only_on_null(column_of):
    coverage = [{"plan": 0, "hospital": 12}, {"hospital": 12}, {}, {"plan": -1}]
    assert column_of("coverage_mos", *coverage) == [0, 12, None, -1]
    assert column_of("rule_cov", *coverage) == [True, False, True, True]
    amounts = [
        {"medreimb_car": 0, "medreimb_op": 5},
        {"medreimb_op": 5, "medreimb_ip": 9},
        {},
    ]
    assert column_of("total_reimb", *amounts) == [0, 5, None]


def test_overlap_checks_only_the_previous_claim(column_of):
    periods = [
        ("20090101", "20090131"),
        ("20090102", "20090103"),
        ("20090110", "20090111"),
    ]
    result = column_of(
        "rule_dup", *({"start": start, "end": end} for start, end in periods)
    )
    assert result == [False, True, False]


def test_overlap_sorts_null_dates_last_and_breaks_ties_by_id(column_of):
    period = {"start": "20090105", "end": "20090106"}
    assert column_of("rule_dup", {"end": "20090131"}, period, period) == [
        False,
        False,
        True,
    ]


def test_flags_dialysis_without_kidney_disease(column_of):
    cases = {
        ("dia01", 2): True,
        ("90935", None): True,
        ("90935", 1): False,
        (None, 2): False,
        (" 90935", 2): False,
        ("dıa01", 2): False,
    }
    result = column_of(
        "rule_mismatch", *({"procedure": p, "kidney": k} for p, k in cases)
    )
    assert result == list(cases.values())


def test_upcoding_requires_nonzero_iqr_and_payment_strictly_above_fence(column_of):
    payments = {
        "at": [10, 20, 30, 40, 100],
        "above": [10, 20, 30, 40, "100.01"],
        "flat": [10, 10, 10, 10, 9999],
        None: [10, 20, 30, 40, 9999],
        "huge": [0, "0.01", "0.02", "1000000000000000.01", "4000000000000000.02"],
    }
    cases = [
        {"procedure": code, "pay": pay}
        for code, amounts in payments.items()
        for pay in amounts
    ]
    flagged = [
        case for case, flag in zip(cases, column_of("rule_upcode", *cases)) if flag
    ]
    assert [case["pay"] for case in flagged] == ["100.01", "4000000000000000.02"]


def test_liability_rule_is_exact_at_boundaries(column_of):
    cases = {(100, 0): True, (100, "1.99"): True, (100, 2): False, (100, 50): False}
    cases |= {
        (100, "50.01"): True,
        ("14.50", "0.29"): False,
        (None, 5): False,
        (0, 5): False,
    }
    cases |= {(-20, 5): True, (-20, -5): False}
    result = column_of(
        "rule_liability", *({"pay": p, "coinsurance": c} for p, c in cases)
    )
    assert result == list(cases.values())


def test_worked_example_end_to_end(table_of):
    screening = Screening(table_of(make_sample_claims()))
    providers = screening.providers
    assert collect_by_key(providers, "provider_p95", PROVIDER) == {
        1: 854.5,
        2: 97,
        3: 50,
    }
    assert collect_by_key(providers, "risk_score", PROVIDER) == approx(
        {1: 40, 2: 80, 3: 42.222222}
    )
    assert collect_by_key(screening.claims, "rule_count") == dict(
        enumerate([0, 1, 0, 0, 3, 1, 0, 0, 0], 1)
    )
    expected = [0.06, 0.13, 0.06, 0.12, 0.77, 0.280817, 0.063333, 0.063333, 0.063333]
    assert collect_by_key(screening.claims, SCORE) == approx(
        dict(enumerate(expected, 1)), abs=1e-6
    )
    assert screening.cutoff == approx(0.730865, abs=1e-6)
    assert screening.scored.filter("is_priority").isEmpty()
    assert [row.clm_id for row in screening.claims.filter("is_priority").collect()] == [
        5
    ]


def test_variety_can_be_scaled_fractionally(table_of):
    screening = Screening(
        table_of(make_sample_claims()), Settings(fractional_variety=True)
    )
    assert collect_by_key(screening.providers, "risk_score", PROVIDER)[2] == approx(90)


def test_single_provider_has_zero_risk_and_tied_scores_are_all_priority(table_of):
    rows = [claim(1, provider=7), claim(2, provider=7), claim(3)]
    screening = Screening(table_of(rows))
    assert collect_by_key(screening.claims, "risk_score") == {1: 0, 2: 0, 3: None}
    assert collect_by_key(screening.claims, SCORE) == {1: 0.07, 2: 0.07, 3: 0.07}
    assert all(collect_by_key(screening.claims, "is_priority").values())


def test_residual_handles_null_zero_and_negative_amounts(spark):
    cases = [(150, 100), (None, 100), (5, 0), (5, None), (-5, -10)]
    claims = create_literal_df(
        spark, cases, f"{PAYMENT} decimal(18,2), provider_p95 double"
    )
    residuals = [row[0] for row in claims.select(scores.payment_residual()).collect()]
    assert residuals == [0.5, 0, None, None, -0.5]


def test_fixed_threshold_tolerates_floating_point_error(spark):
    rows = [
        (1, 200, 100, 5, None),
        (2, Decimal("199.99"), 100, 5, 0),
        (3, None, None, None, None),
    ]
    schema = (
        f"clm_id long, {PAYMENT} decimal(18,2), provider_p95 double, rule_count int"
    )
    claims = create_literal_df(spark, rows, f"{schema}, risk_score double")
    scored = scores.score_claims(claims, scores.ResidualBounds(0.0, 1.0))
    assert collect_by_key(scored, SCORE) == {1: 0.85, 2: 0.84995, 3: 0}
    assert collect_by_key(scored, "is_priority") == {1: True, 2: False, 3: False}


def test_claim_without_flags_row_defaults_to_unflagged(spark):
    flags = create_literal_df(spark, [(0, 2), (1, 0)], "clm_id long, rule_count int")
    result = with_flags(spark.range(3).toDF("clm_id"), flags)
    assert collect_by_key(result, "rule_count") == {0: 2, 1: 0, 2: 0}


def test_strict_mode_error_lists_data_quality_violations(table_of):
    raw = table_of([claim(1), claim(1), claim(2, died="soon"), claim(None, born="x")])
    expected_message = "1 repeated claim ids, 1 unreadable dates in bene_death_dt"
    with pytest.raises(DataQualityError, match=expected_message):
        Screening(raw, Settings(strict=True)).flagged.collect()


def test_results_are_independent_of_row_order_and_partitioning(spark, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    repartitioned = snapshot(raw.repartition(7).sortWithinPartitions(desc("clm_id")))
    assert_same_rows(Screening(repartitioned).claims, Screening(raw).claims)


def test_calibration_is_idempotent(spark):
    rows = [(n, min(n, 195) / 200, n % 2 == 0) for n in range(200)]
    scored = create_literal_df(
        spark, rows, f"clm_id long, {SCORE} double, is_priority boolean"
    )
    calibrated = scores.calibrate(scored)
    assert sorted(collect_by_key(calibrated.filter("is_priority"), SCORE)) == [
        195,
        196,
        197,
        198,
        199,
    ]
    assert_same_rows(scores.calibrate(calibrated), calibrated)
