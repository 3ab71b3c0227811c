"""Upcoding analysis: payment outliers per procedure and the excess amounts paid."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from claimsieve.functions.money import total_paid
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.percentiles import rank_values, percentiles_from_ranks
from claimsieve.operators.scratch import (
    snapshot_with_metrics,
    materialise_if_needed,
    snapshot,
)
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, PAYMENT, PROCEDURE, PROVIDER
from claimsieve.screening.rules import (
    QUARTILES,
    is_upcoded,
    compute_procedure_fences,
    upcoding_fence,
    with_fence,
)
from claimsieve.settings import DEFAULTS, Settings


def compute_procedure_baselines(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the payment count, exact quartiles, fence and outlier count per procedure."""
    claims = materialise_if_needed(claims)
    return count_above_fences(
        claims, compute_procedure_fences(claims, settings)
    ).select(
        PROCEDURE,
        col("n_values").alias("n_payments"),
        *(col(name).cast("double") for name in (*QUARTILES, "fence")),
        "n_above",
    )


def count_above_fences(claims: DataFrame, fences: DataFrame) -> DataFrame:
    """Return each billed procedure's fence with ``n_above``, the count of payments exceeding it."""
    joined = attach(claims, fences, [PROCEDURE], "inner")
    return joined.groupBy(*fences.columns).agg(count_if(is_upcoded()).alias("n_above"))


def compute_excess_payments(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum upcoded payments and their excess over the fence, per provider and procedure.

    Groups with no upcoded claims are omitted.
    """
    valid_claims = materialise_if_needed(claims.dropna(subset=[PROCEDURE, PAYMENT]))
    joined = with_fence(
        valid_claims.dropna(subset=PROVIDER),
        compute_procedure_fences(valid_claims, settings),
    )
    excess = when(is_upcoded(), col(PAYMENT) - col("fence"))
    totals = joined.groupBy(PROVIDER, PROCEDURE).agg(
        count("*").alias("claims"),
        count_if(is_upcoded()).alias("upcoded"),
        total_paid(is_upcoded()).alias("upcoded_paid"),
        F.sum(excess).cast("double").alias("excess_paid"),
    )
    return totals.filter(col("upcoded") > 0)


def find_outliers_iteratively(
    claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove outliers and recompute the fence until convergence; return the removed claims.

    Extreme payments raise the fence and mask smaller outliers. The remaining payments are always a
    procedure's lowest, so ranks are computed only once. Each iteration then processes the distinct
    amounts of the procedures that have not converged, without rescanning the claims.
    """
    claims = materialise_if_needed(claims.select(CLAIM, PROCEDURE, PAYMENT))
    ranked_amounts = snapshot(
        rank_values(claims.dropna(subset=PROCEDURE), [PROCEDURE], PAYMENT)
    )
    steps = sort_array(collect_list(struct("round_no", "fence"))).alias("steps")
    fences_by_procedure = _find_breached_fences(ranked_amounts, settings).groupBy(
        PROCEDURE
    )
    fence_history = fences_by_procedure.agg(steps, F.min("fence").alias("fence"))
    first_breach = F.filter("steps", lambda step: col(PAYMENT) > step["fence"])[0]
    outliers = attach(claims, fence_history, [PROCEDURE], "inner").filter(is_upcoded())
    result = outliers.withColumn("step", first_breach).select(
        CLAIM, PROCEDURE, PAYMENT, "step.*"
    )
    return result.withColumn("fence", col("fence").cast("double"))


def _find_breached_fences(ranked_amounts: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``fence`` for each procedure and ``round_no`` in which a payment exceeds it."""
    remaining, round_results = ranked_amounts, []
    while True:
        fences = _compute_fences_with_counts(remaining, settings)
        breached, metrics = snapshot_with_metrics(fences.filter(col("n_above") > 0))
        round_results.append(
            breached.withColumn("round_no", lit(len(round_results) + 1))
        )
        if not metrics["n_rows"]:
            return reduce(DataFrame.union, round_results)
        inlier_counts = breached.select(
            PROCEDURE, (col("n_values") - col("n_above")).alias("n_values")
        )
        remaining = attach(
            ranked_amounts.drop("n_values"), inlier_counts, [PROCEDURE], "inner"
        )
        remaining = remaining.filter(col("n_below") < col("n_values"))


def _compute_fences_with_counts(
    ranked_amounts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute quartiles, fence and ``n_above`` per procedure from its ranked distinct amounts."""
    ranked_amounts = materialise_if_needed(ranked_amounts)
    quartiles = percentiles_from_ranks(ranked_amounts, [PROCEDURE], PAYMENT, QUARTILES)
    fences = quartiles.withColumn("fence", upcoding_fence(settings))
    n_above = or_zero(F.sum(when(is_upcoded(), col("n_copies"))))
    joined = attach(ranked_amounts.drop("n_values"), fences, [PROCEDURE], "inner")
    return joined.groupBy(*fences.columns).agg(n_above.alias("n_above"))
