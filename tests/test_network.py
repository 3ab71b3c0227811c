"""Tests for network analyses that have no reference SQL, checked against direct computation."""

import random

import numpy as np
import pandas as pd
import pytest

from claimsieve.functions.rows import create_literal_df
from claimsieve.history import read_claims
from claimsieve.investigations.bundles import mine_frequent_bundles
from claimsieve.network.communities import rank_communities
from claimsieve.network.peers import find_nearest_peers
from claimsieve.network.queries import (
    provider_communities,
    risk_propagation,
    similar_providers,
)
from claimsieve.schemas import PATIENT, PROCEDURE, PROVIDER
from tests.support import run_reference_query


def test_network_risk_matches_linear_system_solution(spark, awkward_dir):
    result = (
        risk_propagation(spark, awkward_dir).toPandas().set_index(PROVIDER).sort_index()
    )
    risk = (
        run_reference_query("provider_risk", awkward_dir)
        .to_pandas()
        .set_index(PROVIDER)
        .sort_index()
    )
    relations = run_reference_query("care_relations", awkward_dir).to_pandas()
    incidence = pd.crosstab(relations["provider"], relations[PATIENT]).reindex(
        risk.index, fill_value=0
    )
    patient_counts = incidence.sum(axis=1).to_numpy()
    transition = (
        (incidence / incidence.sum()).to_numpy()
        @ incidence.T.to_numpy()
        / patient_counts.clip(1)[:, None]
    )
    coefficients = np.eye(len(risk)) - 0.5 * (transition + np.diag(patient_counts == 0))
    expected = np.linalg.solve(coefficients, 0.5 * risk["risk_score"])
    assert list(result["patients"]) == list(patient_counts)
    np.testing.assert_allclose(result["network_risk"], expected, rtol=0, atol=1e-8)


def test_detects_planted_communities_despite_hub_patient(spark):
    rng = random.Random(6)
    rows = [(provider, "everywhere", 0) for provider in range(40)] + [
        (98, "own", 0),
        (99, None, 0),
    ]
    for group in range(4):
        for patient in range(40):
            visited = [
                *rng.sample(range(10 * group, 10 * group + 10), 5),
                rng.randrange(40),
            ]
            for provider in visited:
                flag_rate = provider // 10 / 4 + 0.1
                rows.append(
                    (provider, f"{group}-{patient}", int(rng.random() < flag_rate))
                )
    claims = create_literal_df(
        spark, rows, f"{PROVIDER} long, {PATIENT} string, rule_count int"
    )
    result = rank_communities(claims).toPandas().set_index(PROVIDER).sort_index()
    assert list(result["community_id"]) == [p // 10 * 10 for p in range(40)] + [98, 99]
    assert list(result["community_rank"]) == [4 - p // 10 for p in range(40)] + [5, 6]
    assert result.drop_duplicates("community_id")["community_claims"].sum() == len(rows)


@pytest.mark.parametrize("tables, min_claims", [("medium_dir", 20), ("awkward_dir", 5)])
def test_peers_approximate_exact_knn_with_small_blocks(
    spark, request, tables, min_claims
):
    claims = read_claims(spark, request.getfixturevalue(tables), PROVIDER, PROCEDURE)
    result = find_nearest_peers(claims, min_claims=min_claims, block_size=16)
    result = result.toPandas().sort_values([PROVIDER, "peer_rank"])
    non_null_claims = claims.dropna().toPandas()
    counts = pd.crosstab(non_null_claims[PROVIDER], non_null_claims[PROCEDURE])
    counts = counts[counts.sum(axis=1) >= min_claims]
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)

    provider_idx, peer_idx = (
        counts.index.get_indexer(result[name]) for name in (PROVIDER, "peer_npi")
    )
    np.testing.assert_allclose(
        result["cosine"], cosines[provider_idx, peer_idx], rtol=1e-12
    )
    per_provider = result.groupby(PROVIDER)
    assert (result["peer_rank"] == per_provider.cumcount() + 1).all()
    assert result["peer_rank"].max() == 5
    assert (per_provider["cosine"].diff().dropna() < 1e-9).all()
    approx_sums = per_provider["cosine"].sum().reindex(counts.index, fill_value=0)
    exact_sums = np.sort(cosines, axis=1)[:, -5:].sum(axis=1)
    assert (
        approx_sums.sum() >= 0.98 * exact_sums.sum()
        and (approx_sums >= 0.85 * exact_sums).mean() >= 0.98
    )


def test_bundle_mining_handles_visit_with_1000_procedures(spark):
    rows = [("A", f"{code:04d}") for code in range(1000)]
    rows += [(patient, code) for patient in "BC" for code in ("0001", "0002", "0003")]
    claims = create_literal_df(spark, rows, f"{PATIENT} string, {PROCEDURE} string")
    claims = claims.selectExpr(
        "*", f"1 AS {PROVIDER}", "DATE '2024-01-01' AS clm_from_dt"
    )
    bundles = sorted(row.bundle for row in mine_frequent_bundles(claims).collect())
    assert bundles == ["0001|0002", "0001|0002|0003", "0001|0003", "0002|0003"]


@pytest.mark.parametrize(
    "query", [risk_propagation, provider_communities, similar_providers]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
