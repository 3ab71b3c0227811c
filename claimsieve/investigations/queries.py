"""Investigation queries over the claim history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import read_claims, screen_history
from claimsieve.investigations import billing, bundles, overlaps, upcoding
from claimsieve.investigations.holds import decide_holds
from claimsieve.investigations.overlaps import PERIOD_COLUMNS
from claimsieve.investigations.patterns import PATTERN_COLUMNS, discover_rules
from claimsieve.investigations.rebilling import summarise_revisions
from claimsieve.investigations.significance import assess_flag_rates
from claimsieve.investigations.yearly import compute_risk_by_year
from claimsieve.schemas import (
    DIAGNOSIS,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
)
from claimsieve.screening.rules import RULE_INPUTS, is_flagged
from claimsieve.sources.tables import read_feed, read_reviews


def overlap_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for each overlap flag, so reviewers need no further lookups.

    One row per flagged claim with the preceding claim for the same patient and diagnosis, the
    number of overlapping days, and whether the provider and procedure match.
    """
    claims = read_claims(spark, data_dir, *PERIOD_COLUMNS, PROVIDER, PROCEDURE)
    return overlaps.explain_overlap_flags(claims)


def hidden_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that overlap any earlier claim for the same patient and diagnosis.

    The overlap rule only checks the previous claim, so it misses an overlap with a long claim when
    a short one falls in between; ``is_hidden`` marks these cases. Each row has the number of
    overlapping earlier claims, the first such claim and their latest end date.
    """
    return overlaps.find_all_overlaps(read_claims(spark, data_dir, *PERIOD_COLUMNS))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping claims into episodes of care.

    A patient's claims for one diagnosis form an episode if their date ranges overlap, directly or
    transitively. One row per episode with its dates, claims, providers and amount paid.
    """
    return overlaps.merge_episodes(
        read_claims(spark, data_dir, *PERIOD_COLUMNS, PROVIDER, PAYMENT)
    )


def procedure_payment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment quartiles and upcoding threshold (fence) for each procedure.

    One row per procedure with its exact quartiles, its fence and the number of payments above it.
    A flat-fee procedure, whose quartiles are equal, has no fence.
    """
    return upcoding.compute_procedure_baselines(
        read_claims(spark, data_dir, PROCEDURE, PAYMENT)
    )


def upcoding_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess payments from upcoding, for ranking recovery cases.

    One row per provider and procedure with an upcoded claim: the number of such claims, the amount
    paid for them, and the portion of that amount above the procedure's fence.
    """
    return upcoding.compute_excess_payments(
        read_claims(spark, data_dir, PROVIDER, PROCEDURE, PAYMENT)
    )


def iterative_upcoding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upcoded claims, including those masked by more extreme outliers.

    Payments above their procedure's fence are removed and the fence is recomputed until no payment
    exceeds it. One row per removed claim, with the iteration and the fence that removed it.
    """
    return upcoding.find_outliers_iteratively(
        read_claims(spark, data_dir, PROCEDURE, PAYMENT)
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed more than once under different claim ids.

    One row per patient, provider, procedure and day with multiple claims. ``repeat_paid`` is the
    total paid excluding the claim with the lowest id.
    """
    return billing.find_duplicate_services(
        read_claims(spark, data_dir, *billing.SERVICE_KEY, PAYMENT)
    )


def diagnosis_procedure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect diagnosis-procedure mismatches from co-occurrence rather than a code list.

    One row per observed code pair. ``lift`` is the ratio of its claim count to the count expected
    under independence; a pair with lift below 0.2 is treated as a mismatch.
    """
    return billing.code_pair_lift(
        read_claims(spark, data_dir, DIAGNOSIS, PROCEDURE, PAYMENT)
    )


def provider_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's payments with those of its peers for the same procedures.

    One row per provider with its total paid and the cost of the same procedures at the mean prices
    of all other providers. Procedures that no other provider bills are excluded.
    """
    return billing.compare_with_peers(
        read_claims(spark, data_dir, PROVIDER, PROCEDURE, PAYMENT)
    )


def provider_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly billing volume per provider to detect spikes.

    One row per provider and service month with its claim count, amount paid and busiest day.
    ``volume_ratio`` compares the month with the average of the previous six calendar months,
    including months with no claims.
    """
    return billing.monthly_volume(
        read_claims(spark, data_dir, PROVIDER, FROM_DATE, PAYMENT)
    )


def provider_risk_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year risk scores for each provider.

    Each service year is screened independently. One row per provider and year, with the previous
    year's risk score if the provider had claims in that year.
    """
    return compute_risk_by_year(read_claims(spark, data_dir, PROVIDER, *RULE_INPUTS))


def procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedures often billed separately for one visit, which may indicate unbundling.

    A visit is identified by patient, provider and day. One row per set of two or more procedures
    that occurs in at least three visits and at least one ten-thousandth of all visits.
    """
    return bundles.mine_frequent_bundles(
        read_claims(spark, data_dir, *bundles.VISIT_KEY, PROCEDURE)
    )


def provider_high_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a provider billed for an implausibly high number of patients.

    One row per provider and day with at least five patients and at least three times as many as on
    its median working day. These days may indicate billing for services not rendered.
    """
    return billing.find_high_volume_days(
        read_claims(spark, data_dir, PROVIDER, PATIENT, FROM_DATE, PAYMENT)
    )


def provider_rebilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise claim revisions per provider, e.g. to detect recoding for higher payment.

    One row per provider in the feed: the number of its submissions that were later voided,
    replaced, recoded or raised, and the net change in payment.
    """
    return summarise_revisions(read_feed(spark, data_dir))


def prepayment_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which claims to hold, using only review verdicts issued before submission.

    One row per submission with its provider's point-in-time reviewed claims, confirmed frauds and
    confirmed fraud amount. A submission is held if at least three claims, and at least a quarter of
    those reviewed, are confirmed. Overturned verdicts stop counting, so a hold can be lifted.
    """
    claims = read_claims(spark, data_dir, PROVIDER, PAYMENT)
    return decide_holds(
        claims, read_feed(spark, data_dir), read_reviews(spark, data_dir)
    )


def provider_flag_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each provider's flag rate is significantly high given its claim count.

    One row per provider with the exact binomial ``p_value`` against the overall flag rate.
    ``is_significant`` controls the false discovery rate at 5%.
    """
    return assess_flag_rates(screen_history(spark, data_dir).flagged)


def rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules from unflagged claims that reviewers confirmed as fraud.

    One row per combination of up to three of provider, procedure, diagnosis, state and processing
    code with at least three confirmed claims and twice the baseline hit rate, unless a subset
    already qualifies. ``claims`` and ``unlabelled_paid`` show the review workload it would add.
    """
    unflagged_claims = screen_history(spark, data_dir, *PATTERN_COLUMNS).flagged.filter(
        ~is_flagged()
    )
    return discover_rules(unflagged_claims, read_reviews(spark, data_dir))
