"""Approximate queries over the claim history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import read_claims, screen_history
from claimsieve.investigations.upcoding import count_above_fences
from claimsieve.operators.scratch import materialise_if_needed
from claimsieve.plans.output import get_output_warehouse
from claimsieve.schemas import (
    DIAGNOSIS,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    STATE,
)
from claimsieve.sketches import distinct, quantiles


def approx_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review queue using a cutoff estimated in a single pass.

    Returns one row per claim with its exact score. The cutoff ``p_cut`` is an observed score within
    0.01% rank error of the 99th percentile. Tied scores get the same priority.
    """
    return quantiles.with_approx_priority(screen_history(spark, data_dir).scored)


def approx_provider_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate provider baselines with bounded memory per provider and no sorting.

    Returns one row per provider with a payment. The median and 95th percentile are observed
    payments with a rank error of about 0.3%; the payment count is exact.
    """
    return quantiles.estimate_provider_baselines(
        read_claims(spark, data_dir, PROVIDER, PAYMENT)
    )


def approx_upcoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate upcoding fences that can be updated monthly without rescanning the history.

    Writes a payment sketch per procedure and month to ``payment_summaries`` and derives quartiles
    from these alone. Returns one row per procedure with the exact count of payments above its fence.
    This is a full refresh; use the ``add-months`` command for incremental updates.
    """
    claims = materialise_if_needed(
        read_claims(spark, data_dir, PROCEDURE, PAYMENT, FROM_DATE)
    )
    summary_table = get_output_warehouse(spark, output_dir)["payment_summaries"]
    summary_table.replace(quantiles.summarise_payments(claims))
    return count_above_fences(
        claims, quantiles.fences_from_summaries(summary_table.read())
    )


def approx_provider_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct procedures, diagnoses and patients per provider.

    Returns one row per provider. The claim count is exact; the distinct counts are exact for small
    providers and within about 1% for large ones.
    """
    claims = read_claims(spark, data_dir, PROVIDER, PROCEDURE, DIAGNOSIS, PATIENT)
    return distinct.estimate_distinct_counts(claims)


def approx_patient_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the dashboard's distinct patient counts from pre-aggregated sketches.

    Writes a patient sketch per state and month to ``patient_summaries``, then rolls these up by
    state and year, by state, by year and overall. Each patient is counted once per group.
    """
    claims = read_claims(spark, data_dir, STATE, PATIENT, FROM_DATE)
    summary_table = get_output_warehouse(spark, output_dir)["patient_summaries"]
    summary_table.replace(distinct.summarise_patients(claims))
    return distinct.roll_up_patients(summary_table.read())
