"""Reports that explain provider risk scores and claim anomaly scores."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from claimsieve.functions.money import total_paid
from claimsieve.functions.scaling import round_half_up
from claimsieve.operators.ordered import top_n_per_group, with_global_rank
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.reports.headline import RISK_DECIMALS
from claimsieve.schemas import CLAIM, PAYMENT, PROVIDER, RULES, SCORE
from claimsieve.screening.providers import risk_score
from claimsieve.screening.scores import COMPONENTS, SCORE_DECIMALS
from claimsieve.settings import DEFAULTS, Settings

# Display names of the score components, in the same order as COMPONENTS.
COMPONENT_NAMES = ("residual", "rules", "provider")


def explain_risk(providers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each provider's scaled metrics, and its score and rank under both variety scalings."""
    explained = providers.select(
        PROVIDER,
        "s_median",
        "s_flagrate",
        "s_unique",
        "s_unique_fractional",
        risk_score(replace(settings, fractional_variety=False)).alias("risk_score"),
        risk_score(replace(settings, fractional_variety=True)).alias(
            "risk_score_fractional"
        ),
    )
    for suffix in ("", "_fractional"):
        score = round_half_up(col(f"risk_score{suffix}"), RISK_DECIMALS)
        explained = with_global_rank(explained, score, PROVIDER, f"risk_rank{suffix}")
    return explained


def explain_scores(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each claim's score components and the name of the largest weighted contributor."""
    weighted = zip(COMPONENTS, settings.claim_weights, strict=True)
    terms = array(
        *(
            round_half_up(col(name) * weight, SCORE_DECIMALS)
            for name, weight in weighted
        )
    )
    max_term = array_max("terms")
    top_component = lit(list(COMPONENT_NAMES))[array_position("terms", max_term) - 1]
    main_driver = (
        when(max_term > 0, top_component).otherwise("none").alias("main_driver")
    )
    return scored.withColumn("terms", terms).select(
        CLAIM, "resid_ratio", *COMPONENTS, SCORE, main_driver
    )


def summarise_rule_combinations(claims: DataFrame) -> DataFrame:
    """Aggregate claim, payment, provider and priority metrics per observed flag combination."""
    combinations = claims.groupBy(*RULES).agg(
        count("*").alias("claims"),
        total_paid().alias("total_paid"),
        count_distinct(PROVIDER).alias("providers"),
        avg(SCORE).alias("mean_score"),
        count_if("is_priority").alias("priority"),
    )
    combinations, totals = snapshot_with_metrics(combinations, claims=F.sum("claims"))
    share = (col("claims") / totals["claims"]).alias("claim_share")
    return combinations.select(
        *RULES, "claims", share, "total_paid", "providers", "mean_score", "priority"
    )


def top_claims_per_provider(claims: DataFrame, limit: int = 3) -> DataFrame:
    """Return each provider's highest-scoring claims as a starting point for investigation."""
    detail_cols = [CLAIM, PAYMENT, "rule_count", SCORE, "is_priority"]
    provider_claims = claims.dropna(subset=PROVIDER).select(PROVIDER, *detail_cols)
    top = top_n_per_group(
        provider_claims, [PROVIDER], [desc(SCORE), CLAIM], limit, "claim_rank"
    )
    return top.select(PROVIDER, "claim_rank", *detail_cols)
