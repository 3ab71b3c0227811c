"""Approximate percentiles of scores and payments. Results are observed values, not interpolated."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from claimsieve.functions.dates import month_start
from claimsieve.functions.money import from_cents, to_cents
from claimsieve.operators.scratch import snapshot
from claimsieve.schemas import (
    CLAIM,
    FROM_DATE,
    MONEY_TOTAL,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    SCORE,
)
from claimsieve.screening.features import BASELINE_POINTS
from claimsieve.screening.rules import QUARTILES, upcoding_fence
from claimsieve.screening.scores import with_priority
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sketches.months import MONTH

# A KLL sketch of this size uses at most 25 kB and has a rank error of about 0.3%.
_KLL_SIZE = 1024


def with_approx_priority(
    scored: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.0001
) -> DataFrame:
    """Return each claim's score and priority, using a cutoff ``p_cut`` estimated in one pass."""
    # Unlike ``percentile_approx``, this merges summaries by tree aggregation, not in a single task.
    quantiles = scored.approxQuantile(
        SCORE, [float(settings.priority_percentile)], rank_error
    )
    cutoff = quantiles[0] if quantiles else None
    p_cut = lit(cutoff).cast("double").alias("p_cut")
    return with_priority(scored.select(CLAIM, SCORE, p_cut), cutoff)


def estimate_provider_baselines(claims: DataFrame) -> DataFrame:
    """Return each provider's exact payment count and approximate median and 95th percentile."""
    paid_claims = claims.dropna(subset=[PROVIDER, PAYMENT])
    sketches = paid_claims.groupBy(PROVIDER).agg(*_payment_summary())
    return sketches.select(PROVIDER, "n_payments", *_sketch_quantiles(BASELINE_POINTS))


def summarise_payments(claims: DataFrame) -> DataFrame:
    """Build a payment sketch per procedure and service month; undated claims get a null month."""
    paid_claims = claims.dropna(subset=[PROCEDURE, PAYMENT])
    return paid_claims.groupBy(PROCEDURE, month_start(FROM_DATE).alias(MONTH)).agg(
        *_payment_summary()
    )


def fences_from_summaries(
    summaries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each procedure's overall quartiles and upcoding fence from monthly sketches alone.

    Sketch merging is non-deterministic, so the result is materialised to keep reads consistent.
    """
    merged = summaries.groupBy(PROCEDURE).agg(
        F.sum("n_payments").alias("n_payments"),
        kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    quartiles = merged.select(PROCEDURE, "n_payments", *_sketch_quantiles(QUARTILES))
    return snapshot(quartiles).withColumn(
        "fence", upcoding_fence(settings).cast(MONEY_TOTAL)
    )


def _payment_summary() -> list[Column]:
    sketch = kll_sketch_agg_bigint(to_cents(col(PAYMENT)), _KLL_SIZE)
    return [count("*").alias("n_payments"), sketch.alias("sketch")]


def _sketch_quantiles(quantiles: Mapping[str, Decimal]) -> list[Column]:
    return [
        from_cents(
            kll_sketch_get_quantile_bigint("sketch", lit(float(quantile)))
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
