"""Screening evaluation and fraud exposure estimates, using review verdicts as labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
)

from claimsieve.functions.money import total_paid
from claimsieve.functions.rows import explode_cases
from claimsieve.functions.scaling import or_zero, round_half_up
from claimsieve.operators.ordered import scan, sum_preceding
from claimsieve.schemas import CLAIM, PAYMENT, RULES, SCORE
from claimsieve.screening.rules import is_flagged
from claimsieve.screening.scores import COMPONENTS

# Round signals before comparing so that floating-point noise does not break ties.
_SIGNAL_DECIMALS = 9


def claim_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed claim as ``label``."""
    latest = max_by("is_fraud", struct("reviewed_at", "review_id"))
    return (
        reviews.filter(col("is_fraud").isNotNull())
        .groupBy(CLAIM)
        .agg(latest.alias("label"))
    )


def measure_yield(claims: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute hit rate, recall and confirmed fraud payments for each rule, any rule and priority."""
    selectors = {rule: col(rule) for rule in RULES}
    selectors |= {"any_rule": is_flagged(), "is_priority": col("is_priority")}
    label = col("label")

    def build_metrics(name: str) -> dict:
        selected = selectors[name]
        n_labelled = count_if(selected & label.isNotNull())
        n_confirmed = count_if(selected & label)
        return {
            "selector": name,
            "selected": count_if(selected),
            "labelled": n_labelled,
            "confirmed": n_confirmed,
            "confirmed_paid": total_paid(selected & label),
            "hit_rate": try_divide(n_confirmed, n_labelled),
            "recall": try_divide(n_confirmed, count_if(label)),
        }

    claims_with_labels = claims.join(claim_labels(reviews), CLAIM, "left")
    return claims_with_labels.select(explode_cases(map(build_metrics, selectors)))


def measure_separation(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the score and each component over the labelled claims.

    ``area_under_curve`` is the exact probability that a confirmed claim has a higher value than a
    cleared one, with ties counted as 0.5. It is null unless both classes are present.
    """
    labelled = scored.join(claim_labels(reviews), CLAIM)
    value_counts = (
        labelled.unpivot("label", [SCORE, *COMPONENTS], "signal", "value")
        .groupBy("signal", round_half_up(col("value"), _SIGNAL_DECIMALS).alias("value"))
        .agg(
            count_if("label").alias("confirmed"),
            count_if(~col("label")).alias("cleared"),
        )
    )
    cumulative = scan(
        value_counts, ["signal"], ["value"], cleared_below=sum_preceding("cleared")
    )
    u_statistic = F.sum(col("confirmed") * (col("cleared_below") + col("cleared") / 2))
    n_confirmed = F.sum("confirmed")
    n_cleared = F.sum("cleared")
    return cumulative.groupBy("signal").agg(
        n_confirmed.alias("confirmed"),
        n_cleared.alias("cleared"),
        try_divide(u_statistic, n_confirmed.cast("double") * n_cleared).alias(
            "area_under_curve"
        ),
    )


def estimate_exposure(claims: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimate fraud counts and losses, stratified by rule count and priority flag.

    Suspicious claims are reviewed more often, so labels are only extrapolated within a stratum,
    where the labelled claims are assumed to be a random sample. The estimates are null for a
    stratum with no labels, and the standard error is null with fewer than two.
    """
    is_fraud = col("label").cast("double")
    loss = is_fraud * or_zero(PAYMENT)
    n_claims = count("*")
    n_labelled = count("label")
    variance = (
        try_divide(var_samp(loss), n_labelled) * n_claims * (n_claims - n_labelled)
    )
    claims_with_labels = claims.join(claim_labels(reviews), CLAIM, "left")
    return claims_with_labels.groupBy("rule_count", "is_priority").agg(
        n_claims.alias("claims"),
        total_paid().alias("total_paid"),
        n_labelled.alias("labelled"),
        count_if("label").alias("confirmed"),
        (n_claims * avg(is_fraud)).alias("estimated_frauds"),
        (n_claims * avg(loss)).alias("estimated_loss"),
        sqrt(variance).alias("loss_standard_error"),
    )
