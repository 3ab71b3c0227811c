"""Data-quality checks over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import read_claims
from claimsieve.plans.corrections import winning_messages
from claimsieve.quality.delivery_audits import audit_conversions
from claimsieve.quality.drift import DRIFT_COLUMNS, measure_drift
from claimsieve.quality.keys import describe_key_violations
from claimsieve.quality.raw_checks import (
    find_date_issues,
    find_identity_conflicts,
    profile_columns,
)
from claimsieve.screening.features import derive_features
from claimsieve.sources.tables import read_deliveries, read_feed, read_raw


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid claim ids excluded from screening, so they can be fixed upstream.

    One row per duplicate id, labelled ``copies`` (exact duplicates) or ``conflict`` (differing
    versions), and one ``null_key`` row for all rows with a null id.
    """
    return describe_key_violations(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's columns to sanity-check a load.

    One row per column with its null count, exact distinct count, and range (numeric columns) or
    maximum length (string columns). Includes rows that cleaning drops.
    """
    return profile_columns(read_raw(spark, data_dir))


def claim_date_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date issues that cleaning silently ignores.

    One row per claim and issue: an unparseable date, a service that ends before it starts,
    or one that starts before the patient's birth or after their death.
    """
    return find_date_issues(read_raw(spark, data_dir))


def beneficiary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report beneficiaries with conflicting demographics, a sign of bad data or identity misuse.

    One row per beneficiary and attribute (birth, death, sex or race) with multiple values, giving
    the most frequent value and the number of claims that differ from it.
    """
    return find_identity_conflicts(read_raw(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many numeric values become null during ingestion, and why.

    One row per numeric column. Each accepted record is counted once, as absent (its file lacks the
    column), marked as missing, converted or unparseable.
    """
    return audit_conversions(read_deliveries(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the feed and historical claims to detect stale baselines.

    One row each for payment, procedure, state, age, length of stay and coverage, with the
    population stability index between the history and the current version of the feed's claims.
    """
    current = winning_messages(read_feed(spark, data_dir)).filter("NOT is_void")
    return measure_drift(
        read_claims(spark, data_dir, *DRIFT_COLUMNS), derive_features(current)
    )
