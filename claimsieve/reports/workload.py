"""Review workload planning: cutoff sweeps, weight sensitivity, state queues and audit samples."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    sha2,
)

from claimsieve.functions.money import total_paid
from claimsieve.functions.rows import explode_cases
from claimsieve.operators.cutoffs import compute_table_percentiles
from claimsieve.operators.ordered import top_n_per_group
from claimsieve.operators.percentiles import compute_grouped_percentiles
from claimsieve.operators.skew import attach
from claimsieve.reports.explanations import COMPONENT_NAMES
from claimsieve.schemas import CLAIM, PAYMENT, PROVIDER, SCORE, STATE
from claimsieve.screening.scores import anomaly_score
from claimsieve.settings import DEFAULTS, Settings


def sweep_cutoffs(
    scored: DataFrame, permilles: Sequence[int] = (900, 950, 990, 995, 999)
) -> DataFrame:
    """Return each percentile's exact cutoff and the claim, provider and payment totals it selects."""
    cutoffs = compute_table_percentiles(
        scored, [SCORE], [Decimal(p) / 1000 for p in permilles]
    )[SCORE]
    cutoff_cases = explode_cases(
        {"permille": permille, "p_cut": lit(cutoff).cast("double")}
        for permille, cutoff in zip(permilles, cutoffs, strict=True)
    )
    min_cutoff = min(cutoff or 0.0 for cutoff in cutoffs)
    candidates = scored.filter(col(SCORE) >= min_cutoff).select(
        SCORE, PROVIDER, PAYMENT, cutoff_cases
    )
    selected = candidates.filter(col(SCORE) >= col("p_cut"))
    return selected.groupBy("permille", "p_cut").agg(
        count("*").alias("claims"),
        count_distinct(PROVIDER).alias("providers"),
        total_paid().alias("total_paid"),
    )


def compare_weights(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure how the queue changes when each score component's weight is set to zero in turn."""
    scenarios = {"default": settings.claim_weights}
    for excluded_idx, name in enumerate(COMPONENT_NAMES):
        scenarios[f"no_{name}"] = [
            w * (i != excluded_idx) for i, w in enumerate(settings.claim_weights)
        ]
    rescored = scored.select(
        *(anomaly_score(w).alias(name) for name, w in scenarios.items())
    )
    percentiles = compute_table_percentiles(
        rescored, list(scenarios), [settings.priority_percentile]
    )
    cutoffs = {
        name: lit(cutoff).cast("double") for name, (cutoff,) in percentiles.items()
    }
    is_priority = {name: rescored[name] >= cutoff for name, cutoff in cutoffs.items()}

    cases = explode_cases(
        {"scenario": n, "p_cut": cutoffs[n], "now": is_priority[n]} for n in scenarios
    )
    in_scenario = col("now")
    in_baseline = col("usually")
    return (
        rescored.select(is_priority["default"].alias("usually"), cases)
        .groupBy("scenario", "p_cut")
        .agg(
            count_if(in_scenario).alias("priority"),
            count_if(in_scenario & in_baseline).alias("kept"),
            count_if(in_scenario & ~in_baseline).alias("gained"),
            count_if(~in_scenario & in_baseline).alias("lost"),
        )
    )


def state_queues(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return claims that meet their state's priority cutoff, the nationwide cutoff or both."""
    claims = claims.select(CLAIM, STATE, SCORE, "is_priority")
    percentiles = {"state_cut": settings.priority_percentile}
    cutoffs = compute_grouped_percentiles(claims, [STATE], SCORE, percentiles)
    return (
        attach(claims, cutoffs, [STATE], null_safe=True)
        .withColumn("is_state_priority", col(SCORE) >= col("state_cut"))
        .filter(col("is_state_priority") | col("is_priority"))
        .select(CLAIM, STATE, SCORE, "state_cut", "is_state_priority", "is_priority")
    )


def draw_audit_sample(
    claims: DataFrame, per_stratum: int = 25, seed: str = "audit"
) -> DataFrame:
    """Draw a sample stratified by state and priority flag, with sampling weights.

    Claims are selected in order of the SHA-256 digest of ``<seed>:<claim id>``, which an external
    auditor can reproduce with any tool.
    """
    stratum_keys = [STATE, "is_priority"]
    digest = sha2(concat(lit(f"{seed}:"), col(CLAIM).cast("string")), 256)
    candidates = claims.select(CLAIM, *stratum_keys, digest.alias("digest"))
    sampled = top_n_per_group(
        candidates, stratum_keys, ["digest"], per_stratum, "draw_no"
    )
    stratum_sizes = claims.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return attach(sampled, stratum_sizes, stratum_keys, null_safe=True).select(
        CLAIM, *stratum_keys, "draw_no", "stratum_size", weight.alias("sample_weight")
    )
