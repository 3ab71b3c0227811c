"""Report entry points. Each reruns the screening on the claim history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import screen_history
from claimsieve.reports import explanations, headline, populations, verdicts, workload
from claimsieve.schemas import COUNTY, FROM_DATE, PATIENT, STATE
from claimsieve.sources.tables import read_reviews


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs.

    One row with the claim count, total paid, and the count and rate of flagged and priority
    claims. A priority claim does not necessarily violate a rule.
    """
    return headline.compute_kpis(screen_history(spark, data_dir).claims)


def report_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk providers as candidates for investigation.

    Each row has the provider's profile and ``risk_rank``; ties are broken by provider id. There is
    no minimum claim count, so check ``claims_cnt`` when interpreting the score.
    """
    return headline.top_providers(screen_history(spark, data_dir).providers)


def report_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs by state and month of service.

    Null states and dates form their own groups, so the totals reconcile with ``report_kpis``.
    Priority is based on the nationwide cutoff.
    """
    return headline.state_trends(
        screen_history(spark, data_dir, STATE, FROM_DATE).claims
    )


def report_priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual review queue.

    One row per priority claim with its patient, provider, payment and flags. ``queue_position``
    starts at 1 for the highest score; ties are broken by claim id, and the queue is not truncated.
    """
    return headline.priority_queue(
        screen_history(spark, data_dir, PATIENT, FROM_DATE).claims
    )


def report_high_flag_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers with a flag rate above 90%.

    Per-rule counts help distinguish billing practices from data quality issues, such as coverage
    that is never populated. A claim is counted under every rule that it violates.
    """
    screening = screen_history(spark, data_dir)
    return headline.high_flag_providers(screening.flagged, screening.providers)


def provider_risk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each provider's risk score by component.

    One row per provider with its three scaled metrics. Score and rank are reported two ways: with
    procedure variety points only for providers at the maximum (the screening default), and with
    fractional points. Tied scores share a rank.
    """
    return explanations.explain_risk(screen_history(spark, data_dir).providers)


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each claim's anomaly score by component.

    One row per claim with its payment residual, rule and provider risk components, each scaled to
    [0, 1], and the name of the largest contributor (``none`` if the score is 0).
    """
    return explanations.explain_scores(screen_history(spark, data_dir).scored)


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rule co-occurrence to identify redundant rules and those with high payments.

    One row per observed combination of the five flags, with its claims, payments, providers,
    mean score and priority claims. Unflagged claims form their own combination.
    """
    return explanations.summarise_rule_combinations(
        screen_history(spark, data_dir).claims
    )


def provider_top_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's three highest-scoring claims as a starting point for investigation.

    ``claim_rank`` starts at 1; ties are broken by claim id. Providers without a flagged claim are
    included.
    """
    return explanations.top_claims_per_provider(screen_history(spark, data_dir).claims)


def priority_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the review workload across priority cutoffs.

    One row for each of the top 10%, 5%, 1%, 0.5% and 0.1% of scores, with the exact cutoff and the
    claim count, provider count and total paid for claims at or above it.
    """
    return workload.sweep_cutoffs(screen_history(spark, data_dir).scored)


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the review queue's sensitivity to each score component.

    One row for the default weights and one for each component with its weight set to zero, with
    that scenario's cutoff and the number of claims retained in, added to and removed from the queue.
    """
    return workload.compare_weights(screen_history(spark, data_dir).scored)


def priority_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state review queues alongside the nationwide queue.

    One row per claim in the top 1% of its state, nationwide or both. Scores are computed
    nationwide; only the cutoff is computed per state.
    """
    return workload.state_queues(screen_history(spark, data_dir, STATE).claims)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample that an external auditor can reproduce from the claim ids alone.

    Up to 25 priority and 25 non-priority claims per state. ``sample_weight`` is the number of
    claims that each row represents, so the weights sum to the total claim count.
    """
    return workload.draw_audit_sample(screen_history(spark, data_dir, STATE).claims)


def beneficiary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile beneficiaries to help detect identity misuse.

    One row per beneficiary with claim and flag counts, total paid, maximum score and the peak
    number of distinct billing providers in any 30-day window.
    """
    screening = screen_history(spark, data_dir, PATIENT, FROM_DATE)
    return populations.profile_beneficiaries(screening.claims)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claims to county, state and overall totals.

    ``geo_level`` distinguishes totals from null states or counties. Beneficiary and provider counts
    are exact distinct counts at each level, so unlike the other metrics they are not additive.
    """
    screening = screen_history(spark, data_dir, STATE, COUNTY, PATIENT)
    return populations.roll_up_geography(screening.claims)


def patient_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare screening rates across patient groups to detect disparities.

    One row per sex, race, age band and presence of each chronic condition, with its flag and
    priority rates. A ``priority_ratio`` of 2 means twice the overall probability of review.
    """
    screening = screen_history(spark, data_dir, *populations.PATIENT_ATTRIBUTES)
    return populations.rates_by_patient_group(screening.claims)


def review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules against manual review labels.

    One row for each rule, for any rule and for the priority flag, with the number of claims
    selected, the hit rate (precision on labelled claims), the recall of confirmed fraud, and the
    total paid for the confirmed fraud that it detects.
    """
    claims = screen_history(spark, data_dir).claims
    return verdicts.measure_yield(claims, read_reviews(spark, data_dir))


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the score and its components rank fraud above legitimate claims.

    One row for the anomaly score and for each of its components, with the area under the ROC curve
    over the reviewed claims: 0.5 is random and 1 is perfect.
    """
    scored = screen_history(spark, data_dir).scored
    return verdicts.measure_separation(scored, read_reviews(spark, data_dir))


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fraud losses across all claims, including unreviewed ones.

    One row per rule count and priority flag, with the fraud count and loss extrapolated from its
    reviewed claims, and the standard error of the loss.
    """
    claims = screen_history(spark, data_dir).claims
    return verdicts.estimate_exposure(claims, read_reviews(spark, data_dir))
