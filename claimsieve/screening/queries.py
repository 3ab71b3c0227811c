"""Standalone queries for each screening step, for tracing the lineage of a feature, flag or score.

Every query reads the claim history from a data directory and computes only what its step needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimsieve.functions.rows import create_literal_df
from claimsieve.functions.scaling import min_max_scale
from claimsieve.history import read_claims, screen_history
from claimsieve.operators.scratch import materialise_if_needed
from claimsieve.operators.skew import attach
from claimsieve.schemas import (
    CLAIM,
    CLAIMS_SCORED,
    COUNTY,
    DIAGNOSIS,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    RULES,
    SCORE,
    STATE,
    THRU_DATE,
)
from claimsieve.screening import features, providers, rules
from claimsieve.screening.scores import payment_residual as residual
from claimsieve.sources.tables import read_raw


def drop_unkeyed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null claim ID, without deduplicating."""
    return features.drop_null_claim_ids(read_raw(spark, data_dir))


def standardize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning step's pass-through columns under their standardised names."""
    patient_columns = [PATIENT, STATE, COUNTY, "sex", "race", "chronic_ckd"]
    return read_claims(
        spark, data_dir, *patient_columns, PROVIDER, DIAGNOSIS, PROCEDURE, PAYMENT
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each claim's four date columns; invalid dates become null."""
    return read_claims(
        spark, data_dir, "birth_date", "death_date", FROM_DATE, THRU_DATE
    )


def coverage_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months of plan coverage, falling back to hospital coverage if null."""
    return read_claims(spark, data_dir, "coverage_mos")


def patient_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient liability: deductible plus coinsurance."""
    return read_claims(spark, data_dir, "pt_liability")


def total_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce (not sum) the annual physician, outpatient and inpatient reimbursements, in order."""
    return read_claims(spark, data_dir, "total_reimb")


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between the service start and end dates; 0 if reversed or null."""
    return read_claims(spark, data_dir, "los_days")


def patient_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's age in whole years on the service start date."""
    return read_claims(spark, data_dir, "age")


def provider_payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th percentile payment for each provider with a payment."""
    paid_claims = read_claims(spark, data_dir, PROVIDER, PAYMENT).dropna(subset=PAYMENT)
    return features.compute_provider_baselines(paid_claims)


def join_provider_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its provider's payment percentiles."""
    return _read_with_baselines(spark, data_dir).select(
        CLAIM, PROVIDER, *features.BASELINE_POINTS
    )


def payment_to_p95_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each payment to its provider's 95th percentile."""
    ratio = features.payment_to_p95().alias("amt_to_p95_ratio")
    return _read_with_baselines(spark, data_dir).select(CLAIM, ratio)


def payment_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's excess over its provider's p95, as a fraction of that p95."""
    return _read_with_baselines(spark, data_dir).select(
        CLAIM, residual().alias("resid_ratio")
    )


def previous_claim_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the through date of the patient's previous claim for the same diagnosis."""
    previous_end = col("previous")[THRU_DATE].alias("prev_thru")
    return _read_with_previous_claim(spark, data_dir).select(CLAIM, previous_end)


def rule_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims that overlap the previous claim for the same patient and diagnosis."""
    return _read_with_previous_claim(spark, data_dir).select(
        CLAIM, rules.overlaps_previous().alias("rule_dup")
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims whose patient has no coverage."""
    claims = read_claims(spark, data_dir, "coverage_mos")
    return claims.select(CLAIM, rules.lacks_coverage().alias("rule_cov"))


def rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims that bill dialysis without recorded kidney disease."""
    claims = read_claims(spark, data_dir, PROCEDURE, "chronic_ckd")
    return claims.select(CLAIM, rules.is_dialysis_mismatch().alias("rule_mismatch"))


def join_procedure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its procedure's payment quartiles and the resulting upcoding fence."""
    stat_columns = (col(name).cast("double") for name in (*rules.QUARTILES, "fence"))
    return _read_with_fences(spark, data_dir).select(CLAIM, PROCEDURE, *stat_columns)


def rule_upcoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims whose payment exceeds the procedure's upcoding fence."""
    return _read_with_fences(spark, data_dir).select(
        CLAIM, rules.is_upcoded().alias("rule_upcode")
    )


def rule_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims with an unusually low or high ratio of patient liability to payment."""
    claims = read_claims(spark, data_dir, PAYMENT, "pt_liability")
    return claims.select(CLAIM, rules.has_abnormal_liability().alias("rule_liability"))


def assemble_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five rule flags for each claim."""
    return screen_history(spark, data_dir).flagged.select(CLAIM, *RULES)


def rule_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rules each claim triggers."""
    return screen_history(spark, data_dir).flagged.select(CLAIM, "rule_count")


def join_claim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider profile inputs per claim: provider, procedure, payment and rule count."""
    flagged = screen_history(spark, data_dir).flagged
    return flagged.select(CLAIM, PROVIDER, PROCEDURE, PAYMENT, "rule_count")


def provider_claim_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's claims, including those without a payment."""
    return providers.aggregate_by_provider(
        read_claims(spark, data_dir, PROVIDER), providers.claim_count()
    )


def provider_median_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's median payment; null if it has no payments."""
    baselines = features.compute_provider_baselines(
        read_claims(spark, data_dir, PROVIDER, PAYMENT)
    )
    return baselines.select(PROVIDER, col("provider_median").alias("median_payment"))


def provider_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each provider's claims that trigger at least one rule."""
    return providers.aggregate_by_provider(
        screen_history(spark, data_dir).flagged, providers.flag_rate()
    )


def provider_procedure_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct procedures billed by each provider."""
    return _count_provider_procedures(spark, data_dir)


def scale_provider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the median payment and flag rate to [0, 1] across providers."""
    return screen_history(spark, data_dir).providers.select(
        PROVIDER, "s_median", "s_flagrate"
    )


def scale_procedure_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1 for the providers with the most distinct procedures and 0 for the rest."""
    return providers.scale_profiles(_count_provider_procedures(spark, data_dir)).select(
        PROVIDER, "s_unique"
    )


def provider_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's risk score, from 0 to 100."""
    return screen_history(spark, data_dir).providers.select(PROVIDER, "risk_score")


def join_scoring_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to each claim's anomaly score."""
    scored = screen_history(spark, data_dir).scored
    return scored.select(
        CLAIM, PROVIDER, PAYMENT, "provider_p95", "rule_count", "risk_score"
    )


def scale_payment_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the payment residual to [0, 1]; null if missing or constant across claims."""
    screening = screen_history(spark, data_dir)
    scaled = min_max_scale(col("resid_ratio"), *screening.residual_bounds)
    return screening.scored.select(CLAIM, scaled.alias("s_resid"))


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's anomaly score, from 0 to 1."""
    return screen_history(spark, data_dir).scored.select(CLAIM, SCORE, "rule_count")


def priority_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's score and whether it meets the fixed threshold."""
    return screen_history(spark, data_dir).scored.select(*CLAIMS_SCORED.names)


def priority_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 99th percentile of all scores as a single-row DataFrame."""
    return create_literal_df(
        spark, [(screen_history(spark, data_dir).cutoff,)], "p_cut double"
    )


def join_priority_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's score with the cutoff and the resulting priority flag."""
    screening = screen_history(spark, data_dir)
    p_cut = lit(screening.cutoff).cast("double").alias("p_cut")
    return screening.claims.select(CLAIM, SCORE, p_cut, "is_priority")


def _read_with_previous_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_claims(spark, data_dir, *rules.CASE_KEY, FROM_DATE, THRU_DATE)
    return rules.with_previous_claim(claims)


def _read_with_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = materialise_if_needed(read_claims(spark, data_dir, PROCEDURE, PAYMENT))
    return attach(claims, rules.compute_procedure_fences(claims), [PROCEDURE])


def _read_with_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_provider_baselines(
        read_claims(spark, data_dir, PROVIDER, PAYMENT)
    )


def _count_provider_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_claims(spark, data_dir, PROVIDER, PROCEDURE)
    return providers.aggregate_by_provider(claims, providers.distinct_procedure_count())
