"""Find each provider's nearest peers by procedure mix, for use when no specialty is recorded.

Providers are sorted by a weighted MinHash signature of their procedure counts (Moulton and Jiang,
2018), which places similar providers close together. The sorted list is split into fixed-size
blocks, and candidates within each block are ranked by exact cosine similarity. This repeats with
new orderings until the results stop improving. The cost is linear in the number of providers,
even when most of them bill the same procedure.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from claimsieve.operators.ordered import with_row_number, top_n_per_group
from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import repartition_evenly
from claimsieve.schemas import PROCEDURE, PROVIDER

_ORDERINGS_PER_PASS = 3
_SIGNATURE_LENGTH = 5
_COSINE_DECIMALS = 9


def find_nearest_peers(
    claims: DataFrame,
    n_peers: int = 5,
    min_claims: int = 20,
    block_size: int = 512,
    min_gain: float = 0.01,
) -> DataFrame:
    """Return up to ``n_peers`` ranked peers per provider with at least ``min_claims`` coded claims.

    Cosine similarities are exact, but the neighbour search is approximate. It stops when a pass
    yields a relative improvement in total similarity of at most ``min_gain``.
    """
    vectors = snapshot(repartition_evenly(_build_procedure_vectors(claims, min_claims)))
    by_similarity = [F.round("cosine", _COSINE_DECIMALS).desc(), "peer_npi"]
    peers, previous_total = None, 0.0
    for pass_no in count():
        candidates = _find_candidate_peers(vectors, pass_no, n_peers, block_size)
        combined = (
            candidates
            if peers is None
            else candidates.unionByName(peers.drop("peer_rank"))
        )
        deduplicated = combined.groupBy(PROVIDER, "peer_npi").agg(
            F.max("cosine").alias("cosine")
        )
        top_peers = top_n_per_group(
            deduplicated, [PROVIDER], by_similarity, n_peers, "peer_rank"
        )
        peers, metrics = snapshot_with_metrics(top_peers, cosine=F.sum("cosine"))
        if (metrics["cosine"] or 0.0) <= previous_total * (1 + min_gain):
            return peers.select(PROVIDER, "peer_rank", "peer_npi", "cosine")
        previous_total = metrics["cosine"]


def _build_procedure_vectors(claims: DataFrame, min_claims: int) -> DataFrame:
    """Build each provider's sparse procedure count vector, ``mix``; the code set bounds its size."""
    counts = (
        claims.dropna(subset=[PROVIDER, PROCEDURE]).groupBy(PROVIDER, PROCEDURE).count()
    )
    entry = struct(col(PROCEDURE).alias("code"), col("count").cast("double").alias("n"))
    vectors = counts.groupBy(PROVIDER).agg(
        sort_array(collect_list(entry)).alias("mix"), F.sum("count").alias("claims")
    )
    return vectors.filter(col("claims") >= min_claims).drop("claims")


def _find_candidate_peers(
    vectors: DataFrame, pass_no: int, n_peers: int, block_size: int
) -> DataFrame:
    start = pass_no * _ORDERINGS_PER_PASS
    orderings = explode(sequence(lit(start), lit(start + _ORDERINGS_PER_PASS - 1)))
    signature = transform(sequence(lit(1), lit(_SIGNATURE_LENGTH)), _weighted_minhash)
    hashed = vectors.withColumn("ordering", orderings).withColumn(
        "signature", signature
    )
    numbered = with_row_number(
        snapshot(hashed), ["ordering", "signature", PROVIDER], "place"
    )
    blocks = numbered.select(
        "ordering",
        expr(f"place div {block_size} AS block"),
        PROVIDER,
        "mix.code",
        "mix.n",
    )
    return blocks.groupBy("ordering", "block").applyInPandas(
        _make_block_matcher(n_peers), f"{PROVIDER} long, peer_npi long, cosine double"
    )


def _weighted_minhash(draw_no: Column) -> Column:
    """Return the hash of one procedure in ``mix``, sampled in proportion to its squared count.

    All providers use the same random numbers, so similar vectors tend to sample the same procedure.
    """

    def sampling_key(entry: Column) -> Column:
        digest = xxhash64(entry.code, "ordering", draw_no)
        uniform = (shiftrightunsigned(digest, 11) + 1) / 2.0**53
        return struct(
            (-log(uniform) / (entry.n * entry.n)).alias("wait"), digest.alias("hash")
        )

    return array_min(transform("mix", sampling_key))["hash"]


def _make_block_matcher(n_peers: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find_peers_in_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(PROVIDER)
        ids = block[PROVIDER].to_numpy()
        col_idx, codes = pd.factorize(np.concatenate(block["code"].to_list()))
        row_idx = np.repeat(np.arange(len(ids)), block["code"].map(len))
        vectors = np.zeros((len(ids), len(codes)))
        vectors[row_idx, col_idx] = np.concatenate(block["n"].to_list())
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = np.minimum(vectors @ vectors.T, 1.0)
        np.fill_diagonal(cosines, 0.0)
        top_idx = np.argsort(-cosines.round(_COSINE_DECIMALS), axis=1, kind="stable")[
            :, :n_peers
        ]
        candidates = pd.DataFrame(
            {
                PROVIDER: np.repeat(ids, top_idx.shape[1]),
                "peer_npi": ids[top_idx].ravel(),
                "cosine": np.take_along_axis(cosines, top_idx, axis=1).ravel(),
            }
        )
        return candidates[candidates["cosine"] > 0]

    return find_peers_in_block
