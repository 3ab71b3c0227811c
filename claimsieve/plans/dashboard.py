"""Publish the tables that the dashboard reads."""

from pyspark.sql import DataFrame

from claimsieve.functions.dates import month_start
from claimsieve.operators.scratch import materialise_if_needed
from claimsieve.plans.screening_job import read_published_claims
from claimsieve.reports import headline
from claimsieve.schemas import (
    CLAIM,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    SCORE,
    STATE,
)
from claimsieve.screening.features import payment_to_p95
from claimsieve.screening.rules import is_flagged
from claimsieve.sources.warehouse import Warehouse

# Claim columns the dashboard needs in addition to those the screening returns by default.
DASHBOARD_COLUMNS = (PATIENT, STATE, FROM_DATE)
DASHBOARD_TABLES = (
    "dashboard_claims",
    "report_kpis",
    "report_top_providers",
    "report_state_trends",
    "report_priority_queue",
)


def claim_details(claims: DataFrame) -> DataFrame:
    """Build the dashboard's claim-level table."""
    return claims.select(
        CLAIM,
        month_start(FROM_DATE).alias("claim_month"),
        PATIENT,
        PROVIDER,
        STATE,
        PROCEDURE,
        PAYMENT,
        payment_to_p95().alias("amt_to_p95_ratio"),
        "rule_count",
        is_flagged().alias("is_flagged"),
        "risk_score",
        SCORE,
        "is_priority",
    )


def refresh_dashboard(
    claims: DataFrame, providers: DataFrame, warehouse: Warehouse
) -> None:
    """Publish ``dashboard_claims``, partitioned by month, and the four reports for one screening.

    All five tables are written before any is published, and they share a version tag.
    """
    claims = materialise_if_needed(claims)
    tables = {
        # Rebalance to avoid small files within each month and to split skewed months.
        "dashboard_claims": claim_details(claims).hint("rebalance", "claim_month"),
        "report_kpis": headline.compute_kpis(claims),
        "report_top_providers": headline.top_providers(providers),
        "report_state_trends": headline.state_trends(claims),
        "report_priority_queue": headline.priority_queue(claims),
    }
    warehouse.replace_together(
        tables, partition_by={"dashboard_claims": ["claim_month"]}
    )


def refresh_from_stages(warehouse: Warehouse) -> None:
    """Run ``refresh_dashboard`` on the warehouse's published stage tables."""
    claims = read_published_claims(
        warehouse, *DASHBOARD_COLUMNS, PROCEDURE, PAYMENT, "provider_p95"
    )
    refresh_dashboard(claims, warehouse["provider_risk"].read(), warehouse)


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The ``DASHBOARD_TABLES``; fails if a stopped refresh has left them from different runs."""
    return warehouse.read_together(DASHBOARD_TABLES)
