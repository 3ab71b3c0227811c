"""Mine candidate screening rules from claim value patterns with high confirmed fraud rates."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from claimsieve.functions.money import total_paid
from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import attach
from claimsieve.reports.verdicts import claim_labels
from claimsieve.schemas import CLAIM, DIAGNOSIS, PAYMENT, PROCEDURE, PROVIDER, STATE

PATTERN_COLUMNS = (PROVIDER, PROCEDURE, DIAGNOSIS, STATE, "line_prcsg_ind_cd_1")


def discover_rules(
    claims: DataFrame,
    reviews: DataFrame,
    max_pattern_size: int = 3,
    min_confirmed: int = 3,
    min_lift: int = 2,
) -> DataFrame:
    """Find the most general patterns that meet the fraud thresholds, with their review workload.

    Patterns are mined only from the small set of labelled claims. Unlabelled claims are matched
    only on the column sets that the selected patterns use.
    """
    label = col("label")
    joined = claims.join(claim_labels(reviews), CLAIM, "left")
    joined, totals = snapshot_with_metrics(
        joined.select(*PATTERN_COLUMNS, PAYMENT, label),
        labelled=count(label),
        confirmed=count_if(label),
    )
    sizes = range(1, max_pattern_size + 1)
    col_sets = [cols for size in sizes for cols in combinations(PATTERN_COLUMNS, size)]
    counts = count(label).alias("labelled"), count_if(label).alias("confirmed")
    labelled, confirmed = (
        col(name).cast("decimal(19,0)") for name in ("labelled", "confirmed")
    )
    meets_lift = confirmed * totals["labelled"] >= labelled * (
        min_lift * totals["confirmed"]
    )
    grouped = (
        joined.dropna(subset="label")
        .select(_explode_patterns(col_sets), label)
        .groupBy("pattern")
    )
    qualifying = snapshot(
        grouped.agg(*counts).filter((confirmed >= min_confirmed) & meets_lift)
    )

    subsets = qualifying.select(col("pattern").alias("whole"), "pattern.*")
    subsets = subsets.select("whole", _explode_patterns(col_sets)).filter(
        col("pattern") != col("whole")
    )
    redundant = (
        attach(subsets, qualifying, ["pattern"], "left_semi")
        .select("whole")
        .toDF("pattern")
    )
    non_null_cols = array_compact(
        array(
            *(when(col("pattern")[name].isNotNull(), name) for name in PATTERN_COLUMNS)
        )
    )
    minimal = qualifying.join(redundant, "pattern", "left_anti")
    minimal, metrics = snapshot_with_metrics(minimal, shapes=collect_set(non_null_cols))

    candidates = joined.select(
        _explode_patterns(metrics["shapes"] or col_sets[:1]), PAYMENT, label
    )
    matched = attach(candidates, minimal, ["pattern"], "left_semi").groupBy("pattern")
    hit_rate = count_if(label) / count(label)
    rules = matched.agg(
        count("*").alias("claims"),
        *counts,
        hit_rate.alias("hit_rate"),
        try_divide(hit_rate * totals["labelled"], lit(totals["confirmed"])).alias(
            "lift"
        ),
        total_paid(label.isNull()).alias("unlabelled_paid"),
    )
    return rules.select("pattern.*", *rules.columns[1:])


def _explode_patterns(col_sets: Sequence[Sequence[str]]) -> Column:
    """Explode each row into one ``pattern`` struct per column set whose values are all non-null."""

    def build_pattern_sql(cols: Sequence[str]) -> str:
        fields = ", ".join(
            f"IF({c in cols}, {c}, NULL) AS {c}" for c in PATTERN_COLUMNS
        )
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in cols)
        return f"IF({all_non_null}, struct({fields}), NULL)"

    patterns = array(*(expr(build_pattern_sql(cols)) for cols in col_sets))
    return explode(array_compact(patterns)).alias("pattern")
