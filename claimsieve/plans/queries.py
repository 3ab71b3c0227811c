"""Batch jobs over the tables in a data directory. Each returns its output as a DataFrame.

Without ``output_dir``, tables are written to scratch storage scoped to the application.
"""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import screen_history
from claimsieve.operators.parallel import run_in_parallel
from claimsieve.operators.scratch import snapshot
from claimsieve.plans import corrections
from claimsieve.plans.dashboard import (
    DASHBOARD_COLUMNS,
    read_dashboard,
    refresh_dashboard,
)
from claimsieve.plans.output import get_output_warehouse
from claimsieve.plans.screening_job import (
    STAGE_NAMES,
    read_published_claims,
    run_screening,
)
from claimsieve.plans.stages import write_stage_table
from claimsieve.quality.reconciliation import reconcile
from claimsieve.schemas import CLAIM, PROVIDER, RULES, SCORE
from claimsieve.screening.run import Screening
from claimsieve.sources.raw_table import apply_latest_messages
from claimsieve.sources.tables import locate_table, read_deliveries, read_feed, read_raw
from claimsieve.sources.warehouse import Warehouse


def _build_screened_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    last_stage: str = STAGE_NAMES[-1],
) -> Warehouse:
    warehouse = get_output_warehouse(spark, output_dir)
    source = locate_table(spark, data_dir, "claims_raw")
    run_screening(spark, source, warehouse.location.path, last_stage=last_stage)
    return warehouse


def stage_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``rule_flags`` directly from historical claims, leaving other stages unchanged."""
    warehouse = get_output_warehouse(spark, output_dir)
    staged = write_stage_table(
        warehouse, "rule_flags", screen_history(spark, data_dir).flagged
    )
    warehouse["rule_flags"].publish(staged)
    return warehouse["rule_flags"].read()


def claims_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage 1 and return the valid claims with typed columns and derived features.

    One row per claim id that occurs exactly once, with parsed dates, age, length of stay, coverage,
    liability and its provider's median and 95th percentile payment. All rows with a duplicate id
    go to ``quarantined_claims``.
    """
    return _build_screened_warehouse(spark, data_dir, output_dir, "claims_clean")[
        "claims_clean"
    ].read()


def rule_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run through stage 2 and return each claim's five fraud rule flags and violation count.

    The rules are overlapping dates, no coverage, dialysis without kidney disease, upcoding and
    anomalous patient liability. A rule that cannot be evaluated does not fire.
    """
    return _build_screened_warehouse(spark, data_dir, output_dir, "rule_flags")[
        "rule_flags"
    ].read()


def provider_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run through stage 3 and return each provider's profile and risk score from 0 to 100.

    The score combines median payment, flag rate and procedure variety, each scaled across all
    providers. The claim count is reported but does not affect the score.
    """
    return _build_screened_warehouse(spark, data_dir, output_dir, "provider_risk")[
        "provider_risk"
    ].read()


def claims_scored(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run through stage 4 and return each claim's anomaly score from 0 to 1.

    The score combines the payment's excess over the provider's 95th percentile, rule violations
    and provider risk. Before calibration, claims scoring at least 0.85 are marked as priority.
    """
    return _build_screened_warehouse(spark, data_dir, output_dir, "claims_scored")[
        "claims_scored"
    ].read()


def priority_calibrated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages and return the stored scores with the top 1% marked for review.

    A fixed threshold can leave the review queue empty or overloaded, so the exact 99th percentile
    score is used instead. All ties at the cutoff are marked as priority.
    """
    return _build_screened_warehouse(spark, data_dir, output_dir)[
        "claims_scored"
    ].read()


def fraud_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full screening pipeline, validating and publishing every stage.

    One row per claim with its five flags, provider risk, score and calibrated priority, read back
    from the stage tables. Rerunning with the same ``output_dir`` reuses completed stages.
    """
    claims = read_published_claims(
        _build_screened_warehouse(spark, data_dir, output_dir), PROVIDER
    )
    return claims.select(
        CLAIM, PROVIDER, *RULES, "rule_count", "risk_score", SCORE, "is_priority"
    )


def stage_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile a screening run's row counts and payment totals against the raw table.

    One row per outcome: null id, duplicate id, priority, flagged and clear. Raises if the totals
    do not match the raw table or the stage tables are inconsistent with each other.
    """
    return reconcile(
        read_raw(spark, data_dir),
        _build_screened_warehouse(spark, data_dir, output_dir),
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the dashboard's claim-level table, partitioned by month of service.

    The KPIs, top providers, state trends and priority queue are published with it from the same
    screening run, so they are consistent with these rows.
    """
    warehouse = get_output_warehouse(spark, output_dir)
    screening = screen_history(spark, data_dir, *DASHBOARD_COLUMNS)
    refresh_dashboard(screening.claims, screening.providers, warehouse)
    return read_dashboard(warehouse)["dashboard_claims"]


def claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's new, corrected and voided claims into the raw table and return it.

    The latest message per claim by send time is applied. ``msg_id`` identifies that message and is
    null on untouched rows. A missing raw table is initialised from the historical claims.
    """
    warehouse = get_output_warehouse(spark, output_dir)
    if warehouse.raw.current() is None:
        warehouse.raw.replace(read_raw(spark, data_dir))
    corrections.merge_feed(read_feed(spark, data_dir), warehouse)
    return warehouse.raw.read()


def rescreen_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the review queue before and after applying the feed's corrections.

    One row per claim that ``entered``, ``left`` or ``stayed``, with its score before and after.
    Corrections shift the baselines and the cutoff, so a claim that is not ``in_feed`` can change
    too.
    """
    raw = read_raw(spark, data_dir)
    feed = read_feed(spark, data_dir)
    corrected = apply_latest_messages(raw, snapshot(corrections.winning_messages(feed)))
    before, after = run_in_parallel(
        spark,
        lambda: screen_history(spark, data_dir).claims,
        lambda: Screening(corrected, carry=()).claims,
    )
    return corrections.diff_priority_queues(before, after, feed)


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of claim versions from the feed.

    One row per claim message, including voids, with its version number, validity period and
    payment change from the previous version.
    """
    return corrections.build_version_history(read_feed(spark, data_dir))
