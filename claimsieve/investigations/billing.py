"""Billing anomalies: duplicate services, unusual code pairs, high prices and volume spikes."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    month,
    try_divide,
    year,
)

from claimsieve.functions.dates import month_start
from claimsieve.functions.money import money_sum, total_paid
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.percentiles import compute_grouped_percentiles
from claimsieve.operators.scratch import (
    snapshot_with_metrics,
    materialise_if_needed,
    snapshot,
)
from claimsieve.operators.skew import attach
from claimsieve.schemas import (
    CLAIM,
    DIAGNOSIS,
    FROM_DATE,
    MONEY_TOTAL,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
)

# Claims that share this key bill for the same service.
SERVICE_KEY = (PATIENT, PROVIDER, PROCEDURE, FROM_DATE)


def find_duplicate_services(claims: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs and the amount paid beyond the first claim."""
    by_service = claims.dropna(subset=SERVICE_KEY).groupBy(*SERVICE_KEY)
    repeat_paid = total_paid() - or_zero(min_by(PAYMENT, CLAIM))
    return by_service.agg(
        count("*").alias("claims"),
        F.min(CLAIM).alias("first_clm_id"),
        total_paid().alias("total_paid"),
        repeat_paid.cast(MONEY_TOTAL).alias("repeat_paid"),
    ).filter(col("claims") > 1)


def code_pair_lift(
    claims: DataFrame, lift_threshold: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Compute the lift of each diagnosis-procedure pair and flag those below ``lift_threshold``."""
    code_cols = [DIAGNOSIS, PROCEDURE]
    by_pair = claims.dropna(subset=code_cols).groupBy(*code_cols)
    by_pair = by_pair.agg(count("*").alias("claims"), total_paid().alias("total_paid"))
    by_pair, metrics = snapshot_with_metrics(by_pair, claims=F.sum("claims"))
    pairs = by_pair
    for code in code_cols:
        counts = by_pair.groupBy(code).agg(
            F.sum("claims").cast("decimal(19)").alias(f"n_{code}")
        )
        pairs = attach(pairs, counts, [code], "inner")

    # Use decimals because products of counts overflow 64-bit integers on large tables.
    n_claims = lit(metrics["claims"]).cast("decimal(19)")
    count_product = col(f"n_{DIAGNOSIS}") * col(f"n_{PROCEDURE}")
    observed = col("claims") * n_claims
    expected = count_product.cast("double") / n_claims
    is_mismatch = (
        observed * lift_threshold.denominator < count_product * lift_threshold.numerator
    )
    return pairs.select(
        *code_cols,
        "claims",
        expected.alias("expected_claims"),
        (col("claims") / expected).alias("lift"),
        is_mismatch.alias("is_mismatch"),
        "total_paid",
    )


def compare_with_peers(claims: DataFrame) -> DataFrame:
    """Compare each provider's payments with all other providers' mean price per procedure."""
    paid = claims.dropna(subset=[PROVIDER, PROCEDURE]).filter(col(PAYMENT) > 0)
    stats = paid.groupBy(PROVIDER, PROCEDURE).agg(
        count("*").alias("n"), total_paid().alias("paid")
    )
    stats = materialise_if_needed(stats)
    market = stats.groupBy(PROCEDURE).agg(
        F.sum("n").alias("all_n"), F.sum("paid").alias("all_paid")
    )
    n_peer_claims = col("all_n") - col("n")
    peer_price = (col("all_paid") - col("paid")).cast("double") / n_peer_claims
    comparable = attach(stats, market, [PROCEDURE], "inner").filter(n_peer_claims > 0)
    totals = comparable.groupBy(PROVIDER).agg(
        F.sum("n").alias("claims"),
        money_sum("paid").alias("actual_paid"),
        F.sum(col("n") * peer_price).alias("expected_paid"),
    )
    return totals.withColumn("paid_ratio", col("actual_paid") / col("expected_paid"))


def monthly_volume(claims: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Compare each provider's monthly claim count with its trailing average.

    Claims are pre-aggregated by day and then month, so a window holds at most one row per month.
    """
    valid_claims = claims.dropna(subset=[PROVIDER, FROM_DATE])
    daily = valid_claims.groupBy(PROVIDER, FROM_DATE).agg(
        count("*").alias("claims"), total_paid().alias("total_paid")
    )
    monthly = daily.groupBy(PROVIDER, month_start(FROM_DATE).alias("claim_month")).agg(
        F.sum("claims").alias("claims"),
        money_sum("total_paid").alias("total_paid"),
        F.max("claims").alias("busiest_day_claims"),
    )
    month_index = year("claim_month") * 12 + month("claim_month")
    window = (
        Window.partitionBy(PROVIDER)
        .orderBy(month_index)
        .rangeBetween(-lookback_months, -1)
    )
    ratio = try_divide("claims", col("prior_claims") / lookback_months)
    with_prior = monthly.withColumn(
        "prior_claims", or_zero(F.sum("claims").over(window))
    )
    return with_prior.withColumn("volume_ratio", ratio)


def find_high_volume_days(
    claims: DataFrame, min_patients: int = 5, min_multiple: int = 3
) -> DataFrame:
    """Find days when a provider billed for at least ``min_multiple`` times its median patient count."""
    valid_claims = claims.dropna(subset=[PATIENT, PROVIDER, FROM_DATE])
    daily = snapshot(
        valid_claims.groupBy(PROVIDER, FROM_DATE).agg(
            count_distinct(PATIENT).alias("patients"),
            count("*").alias("claims"),
            total_paid().alias("total_paid"),
        )
    )
    medians = compute_grouped_percentiles(
        daily, [PROVIDER], "patients", {"usual": Decimal("0.5")}
    )
    baselines = medians.select(
        PROVIDER, col("usual").cast("double").alias("usual_patients")
    )
    joined = attach(
        daily.filter(col("patients") >= min_patients), baselines, [PROVIDER], "inner"
    )
    return joined.filter(col("patients") >= min_multiple * col("usual_patients"))
