"""Significance tests for provider flag rates, accounting for claim volume."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    try_divide,
)

from claimsieve.operators.ordered import min_preceding, sum_preceding, with_scans
from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import PROVIDER
from claimsieve.screening.providers import aggregate_by_provider
from claimsieve.screening.rules import is_flagged

_MIN_P_VALUE = 1e-15


def assess_flag_rates(
    flagged: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run an exact one-sided binomial test per provider, with a Benjamini-Hochberg ``q_value``.

    Providers with the same claim and flag counts share one test, which keeps the number of tests
    to compute and sort small.
    """
    counts = aggregate_by_provider(
        flagged, count("*").alias("claims"), count_if(is_flagged()).alias("flagged")
    )
    counts, metrics = snapshot_with_metrics(
        counts, rate=try_divide(F.sum("flagged"), F.sum("claims"))
    )
    rate = metrics["rate"] or 0.0
    n_providers = metrics["n_rows"]
    p_value = greatest(_binomial_upper_tail(rate), lit(_MIN_P_VALUE)).alias("p_value")
    tests = snapshot(counts.groupBy("claims", "flagged").count().select("*", p_value))

    def adjust_p_values(df: DataFrame, scan_fn) -> DataFrame:
        p_value_desc = [desc("p_value"), "claims", "flagged"]
        ranked = scan_fn(df, p_value_desc, n_after=sum_preceding("count"))
        scaled_p = col("p_value") * (n_providers / (n_providers - col("n_after")))
        with_running_min = scan_fn(ranked, p_value_desc, bound=min_preceding(scaled_p))
        return with_running_min.select(
            "claims", "flagged", "p_value", least(scaled_p, "bound").alias("q")
        )

    adjusted = with_scans(
        tests.withColumn("family", lit(0)), ["family"], adjust_p_values
    )
    return attach(counts, adjusted, ["claims", "flagged"]).select(
        *(
            PROVIDER,
            "claims",
            "flagged",
            (col("claims") * rate).alias("expected_flagged"),
        ),
        "p_value",
        col("q").alias("q_value"),
        (col("q") <= false_discovery_rate).alias("is_significant"),
    )


def _binomial_upper_tail(rate: float) -> Column:
    """Return the probability of at least ``flagged`` successes in ``claims`` trials.

    Only outcomes near the mean are summed; the rest are negligible at double precision.
    """

    def upper_tail(n: int, k: int) -> float:
        half_width = 14 * (n * rate * (1 - rate)) ** 0.5 + 60
        outcomes = np.arange(
            max(0, int(n * rate - half_width)), min(n, int(n * rate + half_width)) + 1
        )
        pmf_ratios = (n - outcomes[:-1]) / outcomes[1:] * rate / (1 - rate)
        log_weights = np.append(0, np.cumsum(np.log(pmf_ratios)))
        weights = np.exp(log_weights - log_weights.max())
        return min(weights[outcomes >= k].sum() / weights.sum(), 1.0)

    @arrow_udf("double")
    def upper_tail_udf(claim_counts: pa.Array, flag_counts: pa.Array) -> pa.Array:
        return pa.array(
            map(upper_tail, claim_counts.to_pylist(), flag_counts.to_pylist()),
            pa.float64(),
        )

    return upper_tail_udf("claims", "flagged") if 0 < rate < 1 else lit(1.0)
