"""Detect possible unbundling: sets of procedures often billed separately for one visit."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import attach, repartition_evenly
from claimsieve.schemas import FROM_DATE, PATIENT, PROCEDURE, PROVIDER

VISIT_KEY = (PATIENT, PROVIDER, FROM_DATE)


def mine_frequent_bundles(
    claims: DataFrame, min_visits: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Find all sets of two or more procedures that meet ``min_visits`` and ``min_support``.

    A visit's basket size is bounded by the number of distinct codes, regardless of its claim count.
    Identical baskets are aggregated before mining.
    """
    valid = claims.dropna(subset=[*VISIT_KEY, PROCEDURE])
    visits = valid.groupBy(*VISIT_KEY).agg(
        sort_array(collect_set(PROCEDURE)).alias("codes")
    )
    baskets = visits.groupBy("codes").agg(count("*").alias("visits"))
    baskets, metrics = snapshot_with_metrics(baskets, visits=F.sum("visits"))
    n_visits = metrics["visits"] or 0
    itemsets = _mine_frequent_itemsets(
        baskets, max(min_visits, math.ceil(min_support * n_visits))
    )
    return itemsets.filter(size("bundle") > 1).select(
        array_join("bundle", "|").alias("bundle"),
        size("bundle").alias("bundle_size"),
        "visits",
        try_divide("visits", lit(n_visits)).alias("support"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_visits: int) -> DataFrame:
    """Mine frequent itemsets level by level, extending each with a later code from its baskets.

    Only frequent itemsets are extended, so a visit with a thousand codes does not cause exponential
    work. MLlib's FP-growth overflows the stack on such a visit.
    """
    empty_prefix = array().cast("array<string>")
    prefixes = baskets.filter(size("codes") > 1).withColumn("stem", empty_prefix)
    levels = []
    while True:
        candidates = prefixes.select("stem", explode("codes").alias("code"), "visits")
        counts = candidates.groupBy("stem", "code").agg(F.sum("visits").alias("visits"))
        level, metrics = snapshot_with_metrics(
            counts.filter(col("visits") >= min_visits)
        )
        levels.append(
            level.select(array_append("stem", col("code")).alias("bundle"), "visits")
        )
        if metrics["n_rows"] <= len(levels):
            # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
            return reduce(DataFrame.union, levels)
        prefixes = snapshot(repartition_evenly(_build_next_prefixes(prefixes, level)))


def _build_next_prefixes(prefixes: DataFrame, level: DataFrame) -> DataFrame:
    """Return the frequent itemsets in ``level`` as prefixes, with candidate extension ``codes``.

    A code that is infrequent with a prefix stays infrequent as the prefix grows, so it is pruned.
    """
    extensions = level.groupBy("stem").agg(collect_set("code").alias("frequent"))
    pruned = attach(prefixes, extensions, ["stem"], "inner").select(
        "stem", array_intersect("codes", "frequent").alias("codes"), "visits"
    )
    extended = pruned.select("*", posexplode("codes")).select(
        array_append("stem", col("col")).alias("stem"),
        F.slice("codes", col("pos") + 2, size("codes")).alias("codes"),
        "visits",
    )
    extensible = extended.filter(size("codes") > 0)
    return extensible.groupBy("stem", "codes").agg(F.sum("visits").alias("visits"))
