"""Propagate provider risk through shared patients."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from claimsieve.network.links import care_relations
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.operators.skew import CachedGroups, Groups
from claimsieve.schemas import PATIENT, PROVIDER


def propagate_risk(
    claims: DataFrame,
    providers: DataFrame,
    self_weight: float = 0.5,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute each provider's ``network_risk`` from its risk score and its patients' exposure.

    A patient's exposure is the mean network risk of their providers. A provider's network risk is
    the weighted average of its risk score (weight ``self_weight``) and its patients' mean exposure.
    Providers without patients keep their score. The result is within about ``tolerance`` of the
    exact solution.

    Values propagate along provider-patient edges, so no provider pairs are generated. The system's
    eigenvalues lie between ``self_weight`` and 1, which determines the optimal step size and
    momentum (Polyak, 1964). By default each iteration reduces the error by a factor of six,
    compared with two for plain fixed-point iteration.
    """
    sqrt_weight = math.sqrt(self_weight)
    step_size = 4 / (1 + sqrt_weight) ** 2
    momentum = ((1 - sqrt_weight) / (1 + sqrt_weight)) ** 2
    score = col("risk_score")
    network_risk = col("network_risk")
    residual = (
        self_weight * score
        + (1 - self_weight) * coalesce("around", score)
        - network_risk
    )
    delta = step_size * residual + momentum * col("change")
    updates = {"gap": residual, "change": delta, "network_risk": network_risk + delta}

    relations = care_relations(claims)
    initial = providers.select(
        PROVIDER, score, score.alias("network_risk"), lit(0.0).alias("change")
    )
    state, bounds = snapshot_with_metrics(initial, low=F.min(score), high=F.max(score))
    max_residual = math.inf
    with (
        CachedGroups(relations, [PROVIDER]) as by_provider,
        CachedGroups(relations, [PATIENT]) as by_patient,
    ):
        while max_residual > tolerance:
            neighbour_risk = _aggregate_neighbour_risk(state, by_provider, by_patient)
            joined = state.select(*initial.columns).join(
                neighbour_risk, PROVIDER, "left"
            )
            state, metrics = snapshot_with_metrics(
                joined.withColumns(updates), gap=F.max(F.abs("gap"))
            )
            max_residual = metrics["gap"] or 0.0

    clamped = least(greatest(network_risk, lit(bounds["low"])), lit(bounds["high"]))
    return state.fillna(0, ["patients"]).select(
        PROVIDER, "patients", score, clamped.alias("network_risk")
    )


def _aggregate_neighbour_risk(
    state: DataFrame, by_provider: Groups, by_patient: Groups
) -> DataFrame:
    """Return each provider's ``patients`` count and their current mean exposure (``around``)."""
    edge_risks = by_provider.attach(state.select(PROVIDER, "network_risk"), "inner")
    exposures = edge_risks.groupBy(PATIENT).agg(avg("network_risk").alias("exposure"))
    return (
        by_patient.attach(exposures, "inner")
        .groupBy(PROVIDER)
        .agg(avg("exposure").alias("around"), count("*").alias("patients"))
    )
