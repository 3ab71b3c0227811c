"""Estimate the expected payment for a service from its billing codes and patient attributes.

The log price is modelled as a sum of effects: an intercept, a procedure effect, a diagnosis effect
within that procedure, and so on. Effects are fitted sequentially as medians of the residuals, so
inflated bills do not raise the estimate. The model is a regular table of ``factor``, ``level`` and
``effect`` that can be stored, queried and audited.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exp, lit, log, percentile, rint

from claimsieve.functions.bands import age_band, stay_band
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import DIAGNOSIS, PAYMENT, PROCEDURE, STATE

# Claim columns used to predict the payment.
PRICE_COLUMNS = (PROCEDURE, DIAGNOSIS, "los_days", STATE, "age", "sex", "chronic_ckd")


def _price_factors() -> dict[str, tuple[Column, float]]:
    """Map each factor to its level expression and prior strength.

    The prior strength is the claim count at which a level's effect is shrunk by half.
    """
    patient_group = concat_ws("/", age_band(), "sex", col("chronic_ckd").cast("string"))
    return {
        "base": (lit("all"), 0),
        "procedure": (col(PROCEDURE), 0.2),
        "diagnosis": (concat_ws("/", PROCEDURE, DIAGNOSIS), 3),
        "stay": (stay_band(), 100),
        "state": (col(STATE), 100),
        "patient": (patient_group, 100),
    }


def fit_prices(claims: DataFrame) -> DataFrame:
    """Fit the model on claims with a positive payment and return the effects table."""
    factors = _price_factors()
    level_cols = (level.alias(name) for name, (level, _) in factors.items())
    paid_claims = claims.filter(col(PAYMENT) > 0)
    train_df = snapshot(
        paid_claims.select(*level_cols, log(PAYMENT).alias("unexplained"))
    )
    effect_tables = []
    for name, (_, prior_strength) in factors.items():
        effects = snapshot(_estimate_factor_effects(name, train_df, prior_strength))
        effect_tables.append(
            effects.select(lit(name), name, "effect").toDF("factor", "level", "effect")
        )
        residual = col("unexplained") - or_zero("effect")
        train_df = (
            attach(train_df, effects, [name])
            .withColumn("unexplained", residual)
            .drop("effect")
        )
    return reduce(DataFrame.union, effect_tables)


def _estimate_factor_effects(
    factor: str, train_df: DataFrame, prior_strength: float
) -> DataFrame:
    """Compute the median residual per level, shrunk toward 0 for levels with few claims."""
    # Rounding to thousandths bounds cardinality: log amounts have under 100,000 distinct values.
    quantised_residual = rint(col("unexplained") * 1000).alias("thousandths")
    counts = train_df.dropna(subset=factor).groupBy(factor, quantised_residual).count()
    median = percentile("thousandths", 0.5, col("count")) / 1000
    shrinkage_factor = F.sum("count") / (F.sum("count") + prior_strength)
    return counts.groupBy(factor).agg((median * shrinkage_factor).alias("effect"))


def predict_prices(claims: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``expected_payment`` and ``excess_payment``.

    Null or unseen levels have no effect. Both columns are null if the training set was empty.
    """
    factors = _price_factors()
    joined = claims
    for name, (level, _) in factors.items():
        lookup = effects.filter(col("factor") == name).select("level", "effect")
        joined = attach(joined.withColumn("level", level), lookup, ["level"])
        joined = joined.withColumnRenamed("effect", f"{name}_effect")
    adjustments = sum(or_zero(f"{name}_effect") for name in factors if name != "base")
    expected = exp(col("base_effect") + adjustments)
    return joined.select(
        *claims.columns,
        expected.alias("expected_payment"),
        (col(PAYMENT) - expected).alias("excess_payment"),
    )
