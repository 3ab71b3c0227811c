"""Provider profiles and risk scores (0 to 100)."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, count_if, floor

from claimsieve.functions.scaling import min_max_scale, weighted_sum
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.operators.skew import attach
from claimsieve.schemas import PAYMENT, PROCEDURE, PROVIDER
from claimsieve.screening.features import BASELINE_POINTS, compute_provider_baselines
from claimsieve.screening.rules import is_flagged
from claimsieve.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_MAX_PUBLISHED_COUNT = 2**31 - 1
# Maps each profile metric to the column holding its value min-max scaled across providers.
_SCALED_COLUMNS = {
    "median_payment": "s_median",
    "flag_rate": "s_flagrate",
    "unique_hcpcs_cnt": "s_unique_fractional",
}


def claim_count() -> Column:
    """Return the ``claims_cnt`` aggregate."""
    return count("*").alias("claims_cnt")


def with_published_count(providers: DataFrame) -> DataFrame:
    """Cast ``claims_cnt`` to the 32-bit integer used in published tables; null on overflow."""
    return providers.withColumn("claims_cnt", col("claims_cnt").try_cast("int"))


def flag_rate() -> Column:
    """Return the ``flag_rate`` aggregate: the fraction of claims that violate any rule."""
    return (count_if(is_flagged()) / count("*")).alias("flag_rate")


def distinct_procedure_count() -> Column:
    """Return the ``unique_hcpcs_cnt`` aggregate: the exact count of distinct procedures."""
    return count_distinct(PROCEDURE).cast("int").alias("unique_hcpcs_cnt")


def aggregate_by_provider(
    claims: DataFrame, *agg_exprs: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``agg_exprs`` per provider, excluding claims with a null provider."""
    return claims.dropna(subset=PROVIDER).groupBy(*scope, PROVIDER).agg(*agg_exprs)


def profile_providers(flagged: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute per-provider claim and procedure counts, flag rate, payment range and percentiles.

    Reuses the provider percentile columns if present, as in ``claims_clean``; otherwise computes them.
    """
    payment_range = array(F.min(PAYMENT), F.max(PAYMENT)).alias("payment_range")
    agg_exprs = [claim_count(), flag_rate(), distinct_procedure_count(), payment_range]
    if "provider_median" in flagged.columns:
        baseline_exprs = (F.max(name).alias(name) for name in BASELINE_POINTS)
        profiles = aggregate_by_provider(
            flagged, *agg_exprs, *baseline_exprs, scope=scope
        )
    else:
        profiles = compute_provider_baselines(flagged, *agg_exprs, scope=scope)
    return profiles.withColumnRenamed("provider_median", "median_payment")


def scale_profiles(profiles: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add a column for each available metric, min-max scaled to [0, 1] across providers.

    A metric that is constant across providers scales to null. ``s_unique`` is the floor of the
    scaled distinct procedure count: 1 for providers at the maximum, 0 otherwise.
    """
    metric_cols = [name for name in _SCALED_COLUMNS if name in profiles.columns]
    bound_exprs = {f"min_{name}": F.min(name) for name in metric_cols}
    bound_exprs |= {f"max_{name}": F.max(name) for name in metric_cols}
    max_count_metric = (
        {"most_claims": F.max("claims_cnt")} if "claims_cnt" in profiles.columns else {}
    )
    profiles, bounds = snapshot_with_metrics(
        profiles, **bound_exprs, **max_count_metric
    )
    if (max_claim_count := bounds.get("most_claims") or 0) > _MAX_PUBLISHED_COUNT:
        log.warning(
            "A provider has %d claims; its published claims_cnt is null",
            max_claim_count,
        )
    if scope:
        scope_bounds = profiles.groupBy(*scope).agg(
            *(e.alias(n) for n, e in bound_exprs.items())
        )
        profiles = attach(profiles, scope_bounds, scope, null_safe=True)
        bounds = {name: col(name) for name in bound_exprs}
    scaled = {
        _SCALED_COLUMNS[n]: min_max_scale(
            col(n), bounds[f"min_{n}"], bounds[f"max_{n}"]
        )
        for n in metric_cols
    }
    floored_variety = floor("s_unique_fractional").cast("int")
    return (
        profiles.withColumns(scaled)
        .withColumn("s_unique", floored_variety)
        .drop(*bound_exprs)
    )


def risk_score(settings: Settings = DEFAULTS) -> Column:
    """Return the weighted sum of the scaled metrics from ``scale_profiles``."""
    variety_col = "s_unique_fractional" if settings.fractional_variety else "s_unique"
    return weighted_sum(
        ["s_median", "s_flagrate", variety_col], settings.provider_weights
    )


def score_providers(
    flagged: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per provider with its profile, scaled metrics and ``risk_score``."""
    scaled = scale_profiles(profile_providers(flagged, scope), scope)
    return scaled.withColumn("risk_score", risk_score(settings))
