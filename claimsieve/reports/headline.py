"""Dashboard reports: KPIs, high-risk providers, trends and the review queue."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from claimsieve.functions.dates import month_start
from claimsieve.functions.money import total_paid
from claimsieve.functions.scaling import round_half_up
from claimsieve.operators.ordered import with_row_number
from claimsieve.schemas import (
    CLAIM,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    PROVIDER_RISK,
    RULES,
    SCORE,
    STATE,
)
from claimsieve.screening.providers import with_published_count
from claimsieve.screening.rules import is_flagged

# Round risk scores before ranking so that floating-point noise does not break ties.
RISK_DECIMALS = 9


def _kpi_aggregates() -> list[Column]:
    n_claims = F.count("*")
    n_flagged = count_if(is_flagged())
    n_priority = count_if("is_priority")
    return [
        n_claims.alias("claims"),
        total_paid().alias("total_paid"),
        n_flagged.alias("flagged"),
        try_divide(n_flagged, n_claims).alias("flag_rate"),
        n_priority.alias("priority"),
        try_divide(n_priority, n_claims).alias("priority_rate"),
    ]


def compute_kpis(claims: DataFrame) -> DataFrame:
    """Return one row with the claim count, total paid, and flag and priority counts and rates."""
    return claims.agg(*_kpi_aggregates())


def state_trends(claims: DataFrame) -> DataFrame:
    """Aggregate KPIs by state and month of service."""
    return claims.groupBy(STATE, month_start(FROM_DATE).alias("claim_month")).agg(
        *_kpi_aggregates()
    )


def top_providers(providers: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-risk providers with their profiles and ``risk_rank``."""
    sort_key = (-round_half_up(col("risk_score"), RISK_DECIMALS)).alias("sort_key")
    with_sort_key = with_published_count(providers).select(
        sort_key, *PROVIDER_RISK.names
    )
    top_n = with_sort_key.orderBy("sort_key", PROVIDER).limit(limit)
    collected = top_n.agg(sort_array(collect_list(struct("*"))).alias("top"))
    return collected.select(posexplode("top")).select(
        *(f"col.{name}" for name in PROVIDER_RISK.names),
        (col("pos") + 1).alias("risk_rank"),
    )


def priority_queue(claims: DataFrame) -> DataFrame:
    """Return all priority claims, with ``queue_position`` assigned by descending score."""
    detail_cols = [
        PATIENT,
        PROVIDER,
        FROM_DATE,
        PROCEDURE,
        PAYMENT,
        *RULES,
        "rule_count",
        SCORE,
    ]
    priority_claims = claims.filter("is_priority").select(CLAIM, *detail_cols)
    queue = with_row_number(priority_claims, [desc(SCORE), CLAIM], "queue_position")
    return queue.select(CLAIM, "queue_position", *detail_cols)


def high_flag_providers(
    flagged: DataFrame, providers: DataFrame, threshold: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return providers whose flag rate exceeds ``threshold``, with claim counts per rule."""
    rule_counts = {rule.replace("rule_", "n_"): count_if(rule) for rule in RULES}
    exceeds_threshold = (
        count_if(is_flagged()) * threshold.denominator
        > F.count("*") * threshold.numerator
    )
    counts = flagged.groupBy(PROVIDER).agg(
        exceeds_threshold.alias("is_high"),
        *(count.alias(name) for name, count in rule_counts.items()),
    )
    high_flag_profiles = with_published_count(providers).join(
        counts.filter("is_high"), PROVIDER
    )
    return high_flag_profiles.select(
        PROVIDER, "claims_cnt", "flag_rate", "risk_score", *rule_counts
    )
