"""Unsupervised detection of outliers that the rules do not cover.

The model is a set of conditional frequency tables, one per feature (``aspect``): length of stay
given the procedure, procedure given the diagnosis, and so on. A feature's ``surprise`` is the
surprisal of its value in excess of the mean for the same context, in nats. A claim's score is the
sum over all features, and the largest contributor is reported as the explanation. Model size is
bounded by the cardinality of the code lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    dayofweek,
    floor,
    greatest,
    lit,
    log,
    log2,
    signum,
    struct,
    when,
)

from claimsieve.functions.bands import age_band, stay_band
from claimsieve.functions.rows import explode_cases
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import (
    CLAIM,
    DIAGNOSIS,
    FROM_DATE,
    PAYMENT,
    PROCEDURE,
    PROVIDER,
    THRU_DATE,
)

# Claim columns used to build the outlier features.
OUTLIER_COLUMNS = (
    PROVIDER,
    PROCEDURE,
    DIAGNOSIS,
    PAYMENT,
    FROM_DATE,
    THRU_DATE,
    "age",
    "los_days",
    "death_date",
)
# Pseudo-count that smooths contexts with few claims toward the marginal frequencies.
_PRIOR_CLAIMS = 5


def _aspect_definitions() -> dict[str, tuple[Column, Column]]:
    """Map each feature to the (context, value) expressions used to estimate P(value | context)."""
    payment = F.col(PAYMENT)
    start_date = F.col(FROM_DATE)
    procedure = F.col(PROCEDURE)
    timeline = (
        when(start_date > F.col("death_date"), "after_death")
        .when(~F.col("age").between(0, 115), "impossible_age")
        .when(F.col(THRU_DATE) < start_date, "reversed")
        .when(start_date.isNotNull(), "ordinary")
    )
    return {
        "price": (procedure, signum(payment) * floor(log2(F.abs(payment) + 1) * 2)),
        "stay": (procedure, stay_band()),
        "age": (procedure, age_band()),
        "pairing": (F.col(DIAGNOSIS), procedure),
        "weekday": (procedure, dayofweek(start_date)),
        "timeline": (lit("all"), timeline),
    }


def extract_outlier_features(claims: DataFrame) -> DataFrame:
    """Select the claim id, the provider, and a (``context``, ``value``) struct per feature."""

    def to_string_struct(context: Column, value: Column) -> Column:
        fields = {"context": context.cast("string"), "value": value.cast("string")}
        return struct(
            *(coalesce(col, lit("(none)")).alias(name) for name, col in fields.items())
        )

    feature_cols = (
        to_string_struct(*exprs).alias(name)
        for name, exprs in _aspect_definitions().items()
    )
    return claims.select(CLAIM, PROVIDER, *feature_cols)


def fit_surprisal_model(features: DataFrame) -> DataFrame:
    """Compute the ``surprise`` of each observed (``aspect``, ``context``, ``value``) triple."""
    unpivoted = explode_cases(
        {"aspect": name, "context": F.col(name).context, "value": F.col(name).value}
        for name in _aspect_definitions()
    )
    counts = snapshot(
        features.select(unpivoted).groupBy("aspect", "context", "value").count()
    )
    stats = counts
    for name, keys in {
        "n_all": [],
        "n_context": ["context"],
        "n_value": ["value"],
    }.items():
        totals = counts.groupBy("aspect", *keys).agg(F.sum("count").alias(name))
        stats = attach(stats, totals, ["aspect", *keys], "inner")

    p_marginal = F.col("n_value") / F.col("n_all")
    p_conditional = (F.col("count") + _PRIOR_CLAIMS * p_marginal) / (
        F.col("n_context") + _PRIOR_CLAIMS
    )
    stats = snapshot(stats.withColumn("rarity", -log(p_conditional)))
    mean_surprisal = F.sum(F.col("count") * F.col("rarity")) / F.sum("count")
    context_means = stats.groupBy("aspect", "context").agg(
        mean_surprisal.alias("typical")
    )
    excess_surprisal = F.round(
        greatest(F.col("rarity") - F.col("typical"), lit(0.0)), 9
    )
    return attach(stats, context_means, ["aspect", "context"], "inner").select(
        "aspect", "context", "value", excess_surprisal.alias("surprise")
    )


def score_outliers(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each claim's ``outlier_score`` and its top contributing feature, ``main_oddity``.

    ``main_oddity`` is null if the score is 0. An unseen (context, value) pair gets the model's
    maximum ``surprise`` for that feature.
    """
    feature_names = list(_aspect_definitions())
    fallback_scores = dict(model.groupBy("aspect").agg(F.max("surprise")).collect())
    scored = features
    for name in feature_names:
        lookup = model.filter(F.col("aspect") == name).drop("aspect")
        join_keys = {"context": F.col(name).context, "value": F.col(name).value}
        feature_score = or_zero(coalesce("surprise", lit(fallback_scores.get(name))))
        scored = attach(scored.withColumns(join_keys), lookup, list(join_keys))
        scored = scored.withColumn(name, feature_score).drop("surprise")
    feature_scores = array(*feature_names)
    max_score = greatest(*feature_names)
    top_feature = when(
        max_score > 0, lit(feature_names)[array_position(feature_scores, max_score) - 1]
    )
    total = sum(F.col(name) for name in feature_names)
    return scored.select(
        CLAIM, PROVIDER, total.alias("outlier_score"), top_feature.alias("main_oddity")
    )
