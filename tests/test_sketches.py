"""Tests that approximate jobs match exact results within their error bounds."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, month

from claimsieve.operators.scratch import snapshot
from claimsieve.schemas import (
    DIAGNOSIS,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    SCORE,
    STATE,
)
from claimsieve.sketches import distinct, quantiles, queries
from claimsieve.sketches.months import overwrite_months
from claimsieve.sketches.refresh import add_months
from tests.support import claim, run_reference_query, write_data_folder


@pytest.fixture(scope="module")
def claims(awkward_dir):
    return run_reference_query("claims_clean", awkward_dir).to_pandas()


@pytest.fixture(scope="module")
def many_claims(spark):
    """Return claims with enough distinct values to make sketches lossy; payment rank equals id."""
    return snapshot(
        spark.range(200_000).selectExpr(
            f"1L AS {PROVIDER}",
            f"'A' AS {PROCEDURE}",
            f"CAST(NULL AS STRING) AS {DIAGNOSIS}",
            f"CAST(id div 2 AS STRING) AS {PATIENT}",
            f"CAST(id / 100 AS DECIMAL(18, 2)) AS {PAYMENT}",
            f"date_add(DATE '2023-01-01', CAST(id div 1000 AS INT)) AS {FROM_DATE}",
        )
    )


def assert_rank(values, estimate, quantile, rank_error):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_priority_cutoff_is_within_rank_error(spark, either_dir):
    result = queries.approx_priority(spark, either_dir).toPandas()
    (cutoff,) = result["p_cut"].unique()
    assert_rank(result[SCORE], cutoff, 0.99, 0.0005)
    assert (result["is_priority"] == (result[SCORE] >= cutoff)).all()


def test_provider_baselines_are_within_rank_error(spark, awkward_dir, claims):
    payments = claims.dropna(subset=PAYMENT).groupby(PROVIDER)[PAYMENT]
    result = queries.approx_provider_baselines(spark, awkward_dir).collect()
    assert {
        row[PROVIDER]: row.n_payments for row in result
    } == payments.size().to_dict()
    for row in result:
        assert_rank(payments.get_group(row[PROVIDER]), row.provider_median, 0.5, 0.01)
        assert_rank(payments.get_group(row[PROVIDER]), row.provider_p95, 0.95, 0.01)


def test_upcoding_counts_payments_above_approximate_fences_exactly(
    spark, awkward_dir, claims
):
    payments = claims.dropna(subset=PAYMENT).groupby(PROCEDURE)[PAYMENT]
    result = queries.approx_upcoding(spark, awkward_dir).collect()
    assert {
        row[PROCEDURE]: row.n_payments for row in result
    } == payments.size().to_dict()
    for row in result:
        values = payments.get_group(row[PROCEDURE])
        assert_rank(values, row.q1, 0.25, 0.02)
        assert_rank(values, row.q3, 0.75, 0.02)
        assert row.fence == (4 * row.q3 - 3 * row.q1 if row.q3 > row.q1 else None)
        assert row.n_above == (0 if row.fence is None else (values > row.fence).sum())


def test_adding_months_keeps_sketch_size_and_error_bounded(many_claims, warehouse):
    table = warehouse["payment_summaries"]
    for month_filter in (month(FROM_DATE) <= 4, month(FROM_DATE) >= 4):
        overwrite_months(
            table, quantiles.summarise_payments(many_claims.filter(month_filter))
        )
    assert table.read().agg(count("*"), F.max(length("sketch")) < 26_000).first() == (
        7,
        True,
    )
    (fences,) = quantiles.fences_from_summaries(table.read()).collect()
    assert fences.n_payments == 200_000
    assert max(abs(fences.q1 - 500), abs(fences.q3 - 1500)) <= Decimal("0.01") * 2000


def test_distinct_counts_are_within_error_bounds(
    spark, awkward_dir, claims, many_claims
):
    result = (
        queries.approx_provider_variety(spark, awkward_dir)
        .toPandas()
        .sort_values(PROVIDER)
    )
    exact = claims.groupby(PROVIDER)[
        ["clm_id", PROCEDURE, DIAGNOSIS, PATIENT]
    ].nunique()
    assert (result.set_index(PROVIDER).to_numpy() == exact.to_numpy()).all()
    estimates = distinct.estimate_distinct_counts(many_claims).first()
    assert tuple(estimates) == (1, 200_000, 1, 0, pytest.approx(100_000, rel=0.03))


def test_patient_rollup_counts_distinct_patients(spark, awkward_dir, claims):
    valid = claims.dropna(subset=[PATIENT, FROM_DATE]).fillna({STATE: "none"})
    valid = valid.assign(year=[day.year for day in valid[FROM_DATE]])
    result = queries.approx_patient_rollup(spark, awkward_dir).collect()
    n_groups = (len(valid.groupby(keys)) for keys in ([STATE, "year"], STATE, "year"))
    assert len(result) == sum(n_groups) + 1
    for row in result:
        group = (
            valid[valid[STATE] == (row[STATE] or "none")]
            if "state" in row.rollup_level
            else valid
        )
        group = (
            group[group["year"] == row.claim_year]
            if "year" in row.rollup_level
            else group
        )
        assert (row.claims, row.patients) == (len(group), group[PATIENT].nunique())


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("approx_")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_refresh_drops_stale_months_and_supports_adding_new_months(
    spark, tmp_path, table_of, warehouse
):
    def read_totals():
        payments = quantiles.fences_from_summaries(
            warehouse["payment_summaries"].read()
        )
        patients = distinct.roll_up_patients(warehouse["patient_summaries"].read())
        return (
            payments.first().n_payments,
            patients.filter("rollup_level = 'all'").first().claims,
        )

    rows = [
        claim(n, patient="A", procedure="B", pay=n, start=f"20240{n}01")
        for n in range(1, 5)
    ]
    for history in (rows[:3], rows[2:3]):
        data_dir = write_data_folder(
            tmp_path / f"history-{len(history)}", claims_raw=history
        )
        queries.approx_upcoding(spark, data_dir, warehouse.location.path)
        queries.approx_patient_rollup(spark, data_dir, warehouse.location.path)
        assert read_totals() == (len(history), len(history))
    add_months(table_of(rows[3:]), warehouse)
    assert read_totals() == (2, 2)
