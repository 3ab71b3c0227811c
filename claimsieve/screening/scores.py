"""Anomaly scores from 0 to 1, and the priority flag that marks a claim for review."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide

from claimsieve.functions.scaling import (
    min_max_scale,
    or_zero,
    round_half_up,
    weighted_sum,
)
from claimsieve.operators.cutoffs import compute_table_percentiles
from claimsieve.schemas import PAYMENT, SCORE
from claimsieve.settings import DEFAULTS, Settings

COMPONENTS = ("s_resid", "s_rules", "s_prisk")
# Round scores so that floating-point error cannot break ties at the cutoff.
SCORE_DECIMALS = 12


class ResidualBounds(NamedTuple):
    """The minimum and maximum payment residual; both None if no claim has one."""

    min_residual: float | None
    max_residual: float | None


def payment_residual() -> Column:
    """Return the payment's excess over the provider's p95, as a fraction of that p95."""
    p95 = col("provider_p95")
    return try_divide(greatest(col(PAYMENT) - p95, lit(0.0)), p95)


def residual_bounds(claims: DataFrame) -> ResidualBounds:
    """Compute the residual bounds. Requires the payment and ``provider_p95`` columns."""
    residuals = claims.select(payment_residual().alias("residual"))
    return ResidualBounds(*residuals.agg(F.min("residual"), F.max("residual")).first())


def anomaly_score(weights: Sequence[float]) -> Column:
    """Return the rounded weighted sum of the ``COMPONENTS`` columns."""
    return round_half_up(weighted_sum(COMPONENTS, weights), SCORE_DECIMALS)


def score_claims(
    claims: DataFrame, bounds: ResidualBounds, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the residual, score components, score and fixed-threshold ``is_priority`` flag.

    Requires ``provider_p95``, ``rule_count`` and ``risk_score``; null inputs contribute zero.
    Residuals are clamped to ``bounds``, since claims newer than the bounds may fall outside them.
    """
    scaled_residual = or_zero(min_max_scale(col("resid_ratio"), *bounds))
    components = {
        "s_resid": least(greatest(scaled_residual, lit(0.0)), lit(1.0)),
        "s_rules": least(or_zero("rule_count"), lit(settings.rule_cap))
        / settings.rule_cap,
        "s_prisk": or_zero("risk_score") / 100,
    }
    scored = (
        claims.withColumn("resid_ratio", payment_residual())
        .withColumns(components)
        .withColumn(SCORE, anomaly_score(settings.claim_weights))
    )
    return with_priority(scored, settings.fixed_threshold)


def priority_cutoff(scored: DataFrame, settings: Settings = DEFAULTS) -> float | None:
    """Compute the exact priority percentile of all scores, or None if there are no claims."""
    return compute_table_percentiles(scored, [SCORE], [settings.priority_percentile])[
        SCORE
    ][0]


def with_priority(scored: DataFrame, cutoff: float | None) -> DataFrame:
    """Set ``is_priority`` to true for scores at or above ``cutoff``; all false if it is None."""
    is_priority = lit(False) if cutoff is None else col(SCORE) >= cutoff
    return scored.withColumn("is_priority", is_priority)


def calibrate(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Recompute ``is_priority`` using a percentile cutoff from the score distribution."""
    return with_priority(scored, priority_cutoff(scored, settings))
