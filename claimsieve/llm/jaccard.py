"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

For the document-by-n-gram matrix A, A times its transpose gives all pairwise overlaps. Only tiles
that can contain a match are computed: those whose documents share a blocking key (``home``, see
``incidence``). Large blocks are split into stripes, and each pair of stripes forms a tile processed
by one task. A tile returns one row per matched document rather than one per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from claimsieve.llm.columns import deduplicate_by_keys
from claimsieve.llm.incidence import MAX_FAN_OUT, build_sparse_rows
from claimsieve.operators.graph import connected_components
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.sizes import shuffle_partitions
from claimsieve.operators.skew import attach

# Each stripe is replicated to all others, so past the target count stripes grow up to the limits.
STRIPE_DOCS = 128
_TARGET_STRIPES = 32
_MAX_STRIPE_DOCS = 1024
_MAX_STRIPE_BYTES = 4 * 2**20
_PANEL_COLUMNS = 4096


def cluster_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    percent: int = 80,
    stripe_docs: int = STRIPE_DOCS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least ``percent`` on ``width``-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``n_links`` (the number of direct matches) for each row. ASCII letters are lowercased. A text
    shorter than ``width`` words is one shingle; null or blank text has no shingles and no links.
    Texts are not truncated, and shingles are compared by 64-bit hash.

    A row with a null id has no links and a null component. Repeated rows count as duplicates of
    each other. Different texts with the same id form one node: its rows share a component and
    their link counts are summed. ``stripe_docs`` and ``max_fan_out`` only affect how the work is
    partitioned, never the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent within 1 to 100")
    if stripe_docs < 1 or max_fan_out < 2:
        raise ValueError("stripe_docs must be positive and max_fan_out at least 2")
    rows_df = snapshot(build_sparse_rows(docs_df, width, percent, max_fan_out))
    candidates_df = rows_df.filter(col("twin_key").isNotNull())
    groups_df = snapshot(
        candidates_df.groupBy("twin_key", "n_shingles", "homes").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("n_twins"),
            F.max(length("grams")).alias("n_bytes"),
        )
    )
    ngrams_df = candidates_df.groupBy("twin_key").agg(first("grams").alias("grams"))
    linked_df = _merge_tile_components(
        snapshot(
            _multiply_tiles(_assign_stripes(groups_df, stripe_docs), ngrams_df, percent)
        )
    )

    clusters_df = groups_df.join(linked_df, "node", "left").select(
        "twin_key",
        coalesce("component", "node").alias("component_id"),
        (coalesce("n_links", lit(0)) + col("n_twins") - 1).alias("n_links"),
    )
    singletons_df = rows_df.filter(col("twin_key").isNull()).select(
        "doc_id", "n_shingles"
    )
    singletons_df = singletons_df.withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    members_df = attach(candidates_df.drop("homes", "grams"), clusters_df, ["twin_key"])
    return singletons_df.unionByName(members_df.drop("twin_key"))


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the rows of ``docs_df`` with the minimum id in each near-duplicate cluster.

    Rows with the same id and text are deduplicated deterministically.
    """
    clusters_df = cluster_near_duplicates(docs_df, width, percent)
    duplicates_df = clusters_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    canonical_df = docs_df.join(
        duplicates_df, docs_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )
    return deduplicate_by_keys(canonical_df, col("doc_id"), xxhash64("text"))


def _assign_stripes(groups_df: DataFrame, stripe_docs: int) -> DataFrame:
    """Assign each node a stripe for every blocking key it shares with another node."""
    exploded_df = groups_df.withColumn("home", explode("homes"))
    required_stripes = greatest(
        least(count("*") / stripe_docs, lit(_TARGET_STRIPES)),
        count("*") / _MAX_STRIPE_DOCS,
        F.sum("n_bytes") / _MAX_STRIPE_BYTES,
    )
    key_stats_df = exploded_df.groupBy("home").agg(
        count("*").alias("n"), ceil(required_stripes).alias("n_stripes")
    )
    return attach(
        exploded_df, key_stats_df.filter(col("n") > 1), ["home"], "inner"
    ).select(
        *("twin_key", "node", "n_twins", "n_shingles", "home", "n_stripes"),
        pmod(xxhash64("twin_key"), "n_stripes").alias("stripe"),
        F.filter("homes", lambda key: key < col("home")).alias("earlier_homes"),
    )


def _multiply_tiles(
    stripes_df: DataFrame, ngrams_df: DataFrame, percent: int
) -> DataFrame:
    def multiply_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _find_tile_components(tile, key[1].as_py(), key[2].as_py(), percent)

    replicated_df = stripes_df.join(ngrams_df, "twin_key").withColumn(
        "other", explode(sequence(lit(0), col("n_stripes") - 1))
    )
    tiles_df = replicated_df.withColumns(
        {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
    )
    # Assign each blocking key's tiles to tasks round-robin; hashing would spread them unevenly.
    n_tasks = shuffle_partitions(stripes_df.sparkSession)
    tile_idx = shiftright(col("high") * (col("high") + 1), 1) + col("low")
    task_id = pmod(F.hash("home") + tile_idx, lit(n_tasks)).cast("int")
    partitioned_df = tiles_df.withColumn("task", task_id).repartitionById(
        n_tasks, "task"
    )
    by_tile = partitioned_df.groupBy("home", "low", "high", "task")
    return by_tile.applyInArrow(multiply_tile, "node long, root long, n_links long")


def _merge_tile_components(tile_components_df: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and ``component`` across all tiles."""
    agg_exprs = F.min("root").alias("anchor"), F.sum("n_links").alias("n_links")
    nodes_df = snapshot(tile_components_df.groupBy("node").agg(*agg_exprs))
    roots_df = (
        tile_components_df.select("node", "root").distinct().join(nodes_df, "node")
    )
    edges_df = (
        roots_df.filter(col("root") != col("anchor"))
        .select("root", "anchor")
        .distinct()
    )
    components_df = connected_components(edges_df.toDF("a", "b")).toDF(
        "anchor", "component"
    )
    joined_df = attach(nodes_df, components_df, ["anchor"])
    return joined_df.select(
        "node", "n_links", coalesce("component", "anchor").alias("component")
    )


def _find_tile_components(
    tile: pa.Table, low_stripe: int, high_stripe: int, percent: int
) -> pa.Table:
    """Return each linked node with its link count and the minimum node reachable in the tile."""
    tile = tile.sort_by("node")
    nodes, group_sizes, sizes, stripes = (
        tile[name].to_numpy() for name in ("node", "n_twins", "n_shingles", "stripe")
    )
    left = np.flatnonzero(stripes == low_stripe)
    right = np.flatnonzero(stripes == high_stripe)
    size_a = sizes[left, None]
    size_b = sizes[None, right]
    is_link = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    if low_stripe == high_stripe:
        is_link = np.triu(is_link, 1)
    # Count each pair only under its smallest common blocking key to avoid double counting.
    is_link &= _count_intersections(tile["earlier_homes"].to_numpy(), left, right) == 0
    if is_link.any():
        ngrams = [np.frombuffer(row, np.int64) for row in tile["grams"].to_pylist()]
        overlaps = _count_intersections(ngrams, left, right)
        is_link &= 100 * overlaps >= percent * (size_a + size_b - overlaps)

    left_idx, right_idx = np.nonzero(is_link)
    src = np.r_[left[left_idx], right[right_idx]]
    dst = np.r_[right[right_idx], left[left_idx]]
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    n_links = np.bincount(src, group_sizes[dst], len(tile)).astype(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _count_intersections(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over panels of shared columns."""
    rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[columns]]
    columns = columns[is_shared[columns]]
    panel_ids, offsets = np.divmod((np.cumsum(is_shared) - 1)[columns], _PANEL_COLUMNS)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for panel_id in range(panel_ids.max(initial=-1) + 1):
        in_panel = panel_ids == panel_id
        panel = np.zeros((len(sets), offsets[in_panel].max() + 1), np.float32)
        panel[rows[in_panel], offsets[in_panel]] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps
