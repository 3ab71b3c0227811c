"""Exact set-similarity self-join that avoids pairing all owners of a frequent item.

With items sorted by ascending frequency, two sets that share ``t`` items must share one that is not
among the last ``t - 1`` of either. Each owner's most frequent items, its *tail*, therefore generate
no candidate pairs and are only used to verify the candidates from rarer items. This is prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). An item that every owner has costs linear work.

A *narrow* owner, one with few frequent items outside its tail, allows further pruning. Sets that
share ``t`` frequent items share three that are not among the last ``t - 3`` of either, so narrow
owners are joined on combinations of three such items, which are much more selective join keys.
"""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from claimsieve.functions.rows import explode_cases
from claimsieve.operators.ordered import top_n_per_group
from claimsieve.operators.scratch import (
    snapshot_with_metrics,
    materialise_if_needed,
    snapshot,
)
from claimsieve.operators.skew import attach

# For items with at most this many owners, generating pairs is cheaper than a later lookup.
_MAX_RARE_FREQUENCY = 16
# Maximum tail length. Truncating a tail generates more candidates but never misses a match.
_MAX_TAIL = 100
# Approximate block size for pairing the owners of a frequent item that is outside their tails.
_BLOCK_SIZE = 256
# For narrow owners: the items per combination, and the maximum prefix length to draw them from.
_COMBINATION_SIZE = 3
_MAX_PREFIX = 8


def find_overlapping_sets(
    members_df: DataFrame, min_shared: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Find owner pairs ``a < b`` meeting both thresholds, with ``shared``, ``size_a``, ``size_b``.

    ``members_df`` must hold distinct, non-null ``(owner, item)`` pairs and should be materialised.
    """
    members_df = snapshot(_with_counts(members_df, min_shared))
    combination_size = min(_COMBINATION_SIZE, min_shared)
    is_eligible = ~col("is_narrow") | (col("card.n_popular") >= col("needed"))
    frequent_df, metrics = snapshot_with_metrics(
        _rank_frequent_items(members_df, min_shared, min_jaccard, combination_size),
        n_can_meet=count_if(is_eligible & (col("place") == 1)),
    )
    is_tail = col("is_narrow") | (col("place") < col("needed"))
    tails_df = frequent_df.filter(is_tail).select("owner", "item")
    matches_df = _rare_item_pairs(members_df)
    if metrics["n_can_meet"] > 1:
        matches_df = matches_df.union(
            _frequent_item_pairs(members_df, frequent_df, tails_df, combination_size)
        )
    candidates_df = snapshot(_promising_pairs(matches_df, min_shared, min_jaccard))
    pairs_df = candidates_df.unionByName(
        _tail_matches(candidates_df, tails_df, members_df)
    )
    overlap = col("shared")
    union_size = col("size_a") + col("size_b") - overlap
    return (
        pairs_df.groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(overlap).alias("shared"))
        .filter(
            (overlap >= min_shared) & _meets_ratio(overlap, union_size, min_jaccard)
        )
    )


def _meets_ratio(part: Column, whole: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= whole * min_ratio.numerator


def _with_counts(members_df: DataFrame, min_shared: int) -> DataFrame:
    """Add item frequency (``popularity``) and owner stats (``card``); drop rows that cannot match."""
    item_counts_df = members_df.groupBy("item").agg(count("*").alias("popularity"))
    members_df = materialise_if_needed(
        attach(members_df, item_counts_df.filter(col("popularity") > 1), ["item"])
    )
    n_frequent = count_if(col("popularity") > _MAX_RARE_FREQUENCY).alias("n_popular")
    owner_stats = struct("owner", count("*").alias("size"), n_frequent).alias("card")
    owner_stats_df = (
        members_df.groupBy("owner")
        .agg(owner_stats)
        .filter(col("card.size") >= min_shared)
    )
    return attach(
        members_df.dropna(subset="popularity"), owner_stats_df, ["owner"], "inner"
    )


def _rank_frequent_items(
    members_df: DataFrame, min_shared: int, min_jaccard: Fraction, combination_size: int
) -> DataFrame:
    """Rank each owner's frequent items in ``place``; add its ``needed`` overlap and ``is_narrow``."""
    frequent_df = members_df.filter(col("popularity") > _MAX_RARE_FREQUENCY)
    ranked_df = top_n_per_group(
        frequent_df, ["owner"], [desc("popularity"), "item"], _MAX_TAIL, "place"
    )
    numerator, denominator = min_jaccard.as_integer_ratio()
    jaccard_bound = expr(
        f"(card.size * {numerator} + {denominator - 1}) div {denominator}"
    )
    min_overlap = greatest(jaccard_bound, lit(min_shared))
    narrow_limit = least(min_overlap - combination_size + _MAX_PREFIX, lit(_MAX_TAIL))
    return ranked_df.withColumns(
        {"needed": min_overlap, "is_narrow": col("card.n_popular") <= narrow_limit}
    )


def _rare_item_pairs(members_df: DataFrame) -> DataFrame:
    """Return a row per owner pair and shared rare item, with owner stats in ``one`` and ``other``."""
    rare_df = members_df.filter(col("popularity") <= _MAX_RARE_FREQUENCY)
    left_df, right_df = (
        rare_df.select("item", col("card").alias(side)) for side in ("one", "other")
    )
    pairs_df = left_df.join(right_df, "item").filter(
        col("one.owner") < col("other.owner")
    )
    return pairs_df.select("one", "other", lit(1).alias("shared"))


def _frequent_item_pairs(
    members_df: DataFrame,
    frequent_df: DataFrame,
    tails_df: DataFrame,
    combination_size: int,
) -> DataFrame:
    """Pair owners on frequent items. ``shared`` is 0 for tail items, which are counted later."""
    rank = col("place")
    min_overlap = col("needed")
    narrow_df = frequent_df.filter(
        col("is_narrow") & (col("card.n_popular") >= min_overlap)
    )
    prefixes = narrow_df.filter(rank > min_overlap - combination_size).groupBy("card")
    prefixes = prefixes.agg(sort_array(collect_list("item")).alias("items"))
    index_combinations = lit(
        [
            list(indices)
            for indices in combinations(range(_MAX_PREFIX), combination_size)
        ]
    )
    valid_combinations = F.filter(
        index_combinations, lambda indices: element_at(indices, -1) < size("items")
    )
    item_combinations = transform(
        valid_combinations,
        lambda indices: transform(indices, lambda i: col("items")[i]),
    )

    def build_signatures(df: DataFrame, items: Column, role: str) -> DataFrame:
        role_cols = {"role": lit(role), "is_combined": lit(role == "combined")}
        return df.select("card", items.alias("items")).withColumns(role_cols)

    non_tail_df = members_df.filter(col("popularity") > _MAX_RARE_FREQUENCY).join(
        tails_df, ["owner", "item"], "left_anti"
    )
    combinations_df = build_signatures(prefixes, explode(item_combinations), "combined")
    index_df = snapshot(
        build_signatures(non_tail_df, array("item"), "head").union(combinations_df)
    )
    # Probe-only ("guest") rows match the non-tail items of non-narrow owners, but never each other.
    probes_df = build_signatures(
        narrow_df.filter(rank >= min_overlap), array("item"), "guest"
    )

    join_keys = ["items", "is_combined"]
    block_counts_df = materialise_if_needed(
        index_df.groupBy(*join_keys).agg(
            ceil(count("*") / _BLOCK_SIZE).alias("n_blocks")
        )
    )
    salt = pmod(xxhash64("card"), "n_blocks").alias("block")
    all_salts = explode(sequence(lit(0), col("n_blocks") - 1)).alias("block")
    left_df = attach(index_df, block_counts_df, join_keys, "inner").select(
        *join_keys, salt, col("card").alias("one")
    )
    right_df = attach(index_df.union(probes_df), block_counts_df, join_keys, "inner")
    right_df = right_df.select(
        *join_keys, all_salts, col("card").alias("other"), "role"
    )
    dedup_condition = (col("role") == "guest") | (col("one.owner") < col("other.owner"))
    pairs_df = left_df.join(right_df, [*join_keys, "block"]).filter(dedup_condition)
    return pairs_df.select(
        "one", "other", (col("role") == "head").cast("int").alias("shared")
    )


def _promising_pairs(
    meetings: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Keep candidate pairs that could meet both thresholds if all their frequent items matched."""
    a = least("one", "other").alias("a")
    b = greatest("one", "other").alias("b")
    pair_counts_df = meetings.groupBy(a, b).agg(F.sum("shared").alias("shared"))
    max_overlap = least(
        col("shared") + least("a.n_popular", "b.n_popular"), "a.size", "b.size"
    )
    union_size = col("a.size") + col("b.size") - max_overlap
    candidates_df = pair_counts_df.filter(
        (max_overlap >= min_shared) & _meets_ratio(max_overlap, union_size, min_jaccard)
    )
    flattened_df = candidates_df.select(
        "a.owner", "b.owner", "a.size", "b.size", "shared"
    )
    return flattened_df.toDF("a", "b", "size_a", "size_b", "shared")


def _tail_matches(
    candidates_df: DataFrame, tails_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared item in either owner's tail."""
    pair_cols = ["a", "b", "size_a", "size_b"]
    a, b = col("a"), col("b")
    both_directions = explode_cases(
        [{"owner": a, "partner": b}, {"owner": b, "partner": a}]
    )
    tail_arrays_df = tails_df.groupBy("owner").agg(collect_list("item").alias("tail"))
    probes_df = attach(
        candidates_df.select(*pair_cols, both_directions),
        tail_arrays_df,
        ["owner"],
        "inner",
    ).select(*pair_cols, col("partner").alias("owner"), explode("tail").alias("item"))
    frequent_df = members_df.filter(col("popularity") > _MAX_RARE_FREQUENCY).select(
        "owner", "item"
    )
    matches_df = attach(probes_df, frequent_df, ["owner", "item"], "left_semi")
    return (
        matches_df.select(*pair_cols, "item")
        .distinct()
        .select(*pair_cols, lit(1).alias("shared"))
    )
