"""Detect communities of providers who share far more patients than expected by chance.

The algorithm optimises the modularity of the bipartite provider-patient graph (Barber, 2007), so
no provider pairs are generated and high-degree nodes do not pull unrelated nodes together. Each
iteration assigns patients, then providers, to the community with the highest gain, and merges
small communities into larger neighbours. Nodes on the same side share no edges, so they can all be
updated in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    when,
)

from claimsieve.network.links import care_relations
from claimsieve.operators.graph import symmetrise_edges
from claimsieve.operators.ordered import with_row_number
from claimsieve.operators.scratch import (
    snapshot_with_metrics,
    materialise_if_needed,
    snapshot,
)
from claimsieve.operators.skew import CachedGroups, Groups, attach
from claimsieve.schemas import PATIENT, PROVIDER
from claimsieve.screening.rules import is_flagged


def detect_communities(claims: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return the ``community`` of each provider that shares at least one patient.

    Stops when an iteration improves modularity, which is at most 1, by less than ``min_gain``.
    """
    relations = care_relations(claims)
    shared = materialise_if_needed(
        _with_degree(relations, PATIENT).filter(col(f"{PATIENT}_degree") > 1)
    )
    edges, metrics = snapshot_with_metrics(_with_degree(shared, PROVIDER))
    with (
        CachedGroups(edges, [PROVIDER]) as by_provider,
        CachedGroups(edges, [PATIENT]) as by_patient,
    ):
        return _optimise_modularity(
            by_provider, by_patient, max(metrics["n_rows"], 1), min_gain
        )


def _with_degree(edges: DataFrame, node_col: str) -> DataFrame:
    degrees = edges.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
    return attach(edges, degrees, [node_col], "inner")


def _optimise_modularity(
    by_provider: Groups, by_patient: Groups, n_edges: int, min_gain: float
) -> DataFrame:
    degrees = by_provider.rows.groupBy(PROVIDER).agg(count("*").alias("degree"))
    best = providers = degrees.withColumn("community", col(PROVIDER))
    best_modularity = 0.0
    while True:
        patients = snapshot(_best_moves(by_provider, providers, PATIENT, n_edges))
        reassigned = _best_moves(by_patient, patients, PROVIDER, n_edges)
        providers, metrics = snapshot_with_metrics(reassigned, gain=F.sum("gain"))
        modularity = (metrics["gain"] or 0.0) / n_edges
        if modularity >= best_modularity:
            best = providers
        if modularity < best_modularity + min_gain:
            return best.select(PROVIDER, "community")
        best_modularity = modularity
        providers = _merge_communities(by_patient, providers, patients, n_edges)


def _best_moves(
    edges: Groups, fixed_nodes: DataFrame, node_col: str, n_edges: int
) -> DataFrame:
    """Return the community with the highest modularity gain for each node in ``node_col``."""
    volumes = fixed_nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    labelled = edges.attach(fixed_nodes.select(*edges.keys, "community"), "inner")
    degree = col(f"{node_col}_degree").alias("degree")
    candidates = labelled.groupBy(node_col, degree, "community").agg(
        count("*").alias("links")
    )
    candidates = attach(candidates, volumes, ["community"], "inner")
    gain = col("links") - col("degree") * (col("volume") / n_edges)
    return candidates.groupBy(node_col).agg(
        F.max("degree").alias("degree"),
        min_by("community", struct(-gain, "community")).alias("community"),
        F.max(gain).alias("gain"),
    )


def _merge_communities(
    by_patient: Groups, providers: DataFrame, patients: DataFrame, n_edges: int
) -> DataFrame:
    """Merge each community into its highest-gain larger neighbour, unless it is a merge target."""
    edges = by_patient.attach(
        patients.select(PATIENT, col("community").alias("b")), "inner"
    )
    edges = attach(
        edges, providers.select(PROVIDER, col("community").alias("a")), [PROVIDER]
    )
    pairs = (
        symmetrise_edges(edges.filter(col("a") != col("b")))
        .groupBy("node", "other")
        .count()
    )

    sides = [
        providers.selectExpr("community", "degree AS providers", "0 AS patients"),
        patients.selectExpr("community", "0 AS providers", "degree AS patients"),
    ]
    sums = (
        F.sum(side).cast("double").alias(side) for side in ("providers", "patients")
    )
    volumes = (
        DataFrame.union(*sides).groupBy("community").agg(struct(*sums, "community"))
    )
    volumes = materialise_if_needed(volumes)
    for join_key, volume_col in [("node", "own"), ("other", "their")]:
        pairs = attach(pairs, volumes.toDF(join_key, volume_col), [join_key], "inner")

    src, dst = col("own"), col("their")
    expected = (src.providers * dst.patients + dst.providers * src.patients) / n_edges
    gain = col("count") - expected
    merges = pairs.filter((gain > 0) & (dst > src)).groupBy(
        col("node").alias("community")
    )
    merges = snapshot(
        merges.agg(min_by("other", struct(-gain, "other")).alias("target"))
    )
    targets = merges.select(col("target").alias("community")).distinct()
    joined = attach(
        providers, merges.join(targets, "community", "left_anti"), ["community"]
    )
    return joined.select(
        PROVIDER, "degree", coalesce("target", "community").alias("community")
    )


def rank_communities(flagged: DataFrame) -> DataFrame:
    """Return each provider with its community's ID, totals and rank by flag rate.

    ``community_id`` is the lowest provider ID in the community. A provider with no shared patients
    forms a singleton community.
    """
    grouped = flagged.dropna(subset=PROVIDER).groupBy(PROVIDER)
    providers = grouped.agg(
        count("*").alias("claims"), count_if(is_flagged()).alias("flagged")
    )
    members = providers.join(detect_communities(flagged), PROVIDER, "left")
    singleton_key = when(col("community").isNull(), col(PROVIDER))
    members = snapshot(members.withColumn("alone", singleton_key))
    communities = members.groupBy("community", "alone").agg(
        F.min(PROVIDER).alias("community_id"),
        count("*").alias("community_size"),
        F.sum("claims").alias("community_claims"),
        F.sum("flagged").alias("community_flagged"),
        (F.sum("flagged") / F.sum("claims")).alias("community_flag_rate"),
    )
    order = [desc("community_flag_rate"), desc("community_claims"), "community_id"]
    ranked = with_row_number(communities, order, "community_rank")
    joined = attach(members, ranked, ["community", "alone"], "inner", null_safe=True)
    return joined.select(PROVIDER, *ranked.drop("community", "alone").columns)
