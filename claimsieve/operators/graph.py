"""Connected components and shortest paths over an undirected edge list with columns ``a``, ``b``.

Neighbours are always aggregated, never collected into a list, and every iteration is materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    explode,
    greatest,
    least,
    xxhash64,
)

from claimsieve.functions.rows import explode_cases
from claimsieve.operators.scratch import (
    snapshot_with_metrics,
    materialise_if_needed,
    scratch_path,
    snapshot,
    store,
)
from claimsieve.operators.skew import CachedGroups, attach


def symmetrise_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions, as columns ``node`` and ``other``."""
    a, b = col("a"), col("b")
    return edges.select(
        explode_cases([{"node": a, "other": b}, {"node": b, "other": a}]), *extra_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the lowest node ID in it.

    Edges are redirected toward smaller nodes until every component is a star, using the large-star
    and small-star operations of Kiveris et al. (SoCC 2014). The number of iterations grows
    logarithmically with path length.
    """
    checksum = bit_xor(xxhash64("a", "b"))
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    edges, metrics = snapshot_with_metrics(oriented, checksum=checksum)
    previous_metrics = None
    while metrics["n_rows"] and metrics != previous_metrics:
        previous_metrics = metrics
        stars = _small_star(materialise_if_needed(_large_star(edges)))
        edges, metrics = snapshot_with_metrics(stars, checksum=checksum)
    adjacency = symmetrise_edges(edges)
    return adjacency.select(
        "node", least("node", "other").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = symmetrise_edges(edges)
    min_ids = adjacency.groupBy("node").agg(F.min(least("node", "other")).alias("b"))
    to_larger = adjacency.filter(col("other") > col("node"))
    return attach(to_larger, min_ids, ["node"], "inner").select(
        col("other").alias("a"), "b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node ``a`` and its smaller neighbours to the minimum among them."""
    min_ids = edges.groupBy("a").agg(F.min("b").alias("least"))
    rewired = attach(edges, min_ids, ["a"], "inner")
    rewired = rewired.select(
        explode(array("a", "b")).alias("a"), col("least").alias("b")
    )
    return rewired.filter(col("a") != col("b")).distinct()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``sources`` has one column, ``node``. Runs a multi-source breadth-first search until no new
    nodes are found. Ties are broken by the lowest source ID.
    """
    spark = edges.sparkSession
    path, hops = scratch_path(spark, "levels"), 0
    frontier, metrics = store(
        sources.select("node", col("node").alias("source")), f"{path}/hops=0"
    )
    previous_frontier = frontier
    with CachedGroups(snapshot(symmetrise_edges(edges)), ["node"]) as adjacency:
        while metrics["n_rows"]:
            by_neighbour = adjacency.attach(frontier, "inner").groupBy(
                col("other").alias("node")
            )
            neighbours = by_neighbour.agg(F.min("source").alias("source"))
            # Any neighbour that was already visited must be in one of the last two frontiers.
            unvisited = neighbours.join(
                previous_frontier.union(frontier), "node", "left_anti"
            )
            previous_frontier, hops = frontier, hops + 1
            frontier, metrics = store(unvisited, f"{path}/hops={hops}")
    return spark.read.schema(f"{frontier.schema.toDDL()}, hops int").parquet(path)
