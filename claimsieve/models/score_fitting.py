"""Fit the anomaly score to review labels: component weights and probability calibration."""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, greatest, lit, log1p

from claimsieve.functions.rows import create_literal_df
from claimsieve.functions.scaling import weighted_sum
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.reports.verdicts import claim_labels
from claimsieve.schemas import CLAIM, SCORE
from claimsieve.screening.scores import COMPONENTS
from claimsieve.settings import DEFAULTS, Settings

_WEIGHTS_SCHEMA = "term string, learned_weight double, hand_weight double, n_labelled long, log_loss double"
# Newton's method converges quadratically, so no more iterations are needed after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6


def learn_weights(
    scored: DataFrame,
    reviews: DataFrame,
    settings: Settings = DEFAULTS,
    penalty: float = 0.00005,
) -> DataFrame:
    """Return logistic regression weights for the score components alongside the configured ones.

    The fit minimises the mean log loss plus an L2 term: ``penalty`` times the sum of squared
    weights, excluding the intercept. The result is empty unless both classes are present.
    """
    labelled = _join_labels(scored.select(CLAIM, *COMPONENTS), reviews)
    labelled, metrics = snapshot_with_metrics(labelled, frauds=F.sum("label"))
    rows = []
    if 0 < (metrics["frauds"] or 0) < metrics["n_rows"]:
        base_odds = metrics["frauds"] / (metrics["n_rows"] - metrics["frauds"])
        weights, loss = _minimise_loss(labelled, math.log(base_odds), penalty)
        terms = zip(
            ["intercept", *COMPONENTS], weights, [None, *settings.claim_weights]
        )
        rows = [(*term, metrics["n_rows"], loss) for term in terms]
    return create_literal_df(scored.sparkSession, rows, _WEIGHTS_SCHEMA)


def _minimise_loss(
    labelled: DataFrame, intercept: float, penalty: float
) -> tuple[list, float]:
    """Return the optimal weights and their unpenalised loss, using Newton's method.

    Each iteration is one aggregation, and only a few are needed. MLlib's L-BFGS takes dozens of
    passes, and on a component as sparse as the residual it is only accurate to six digits.
    """
    ridge = np.diag([0.0] + [2 * penalty] * len(COMPONENTS))
    weights = np.array([intercept] + [0.0] * len(COMPONENTS))
    step = np.zeros_like(weights)
    best_objective = math.inf
    while True:
        candidate = weights + step
        loss, gradient, hessian = _loss_and_derivatives(labelled, candidate)
        objective = loss + candidate @ ridge @ candidate / 2
        newton_step = -np.linalg.solve(hessian + ridge, gradient + ridge @ candidate)
        if np.abs(newton_step).max() <= _CONVERGENCE_TOLERANCE:
            return (candidate + newton_step).tolist(), float(
                loss + gradient @ newton_step
            )
        if objective <= best_objective or math.isclose(objective, best_objective):
            weights = candidate
            step = newton_step
            best_objective = objective
        else:
            step = step / 2


def _loss_and_derivatives(
    labelled: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    terms = [lit(1.0), *map(col, COMPONENTS)]
    log_odds = col("log_odds")
    label = col("label")
    prob = 1 / (1 + exp(-log_odds))
    loss = (
        greatest(log_odds, lit(0.0)) - log_odds * label + log1p(exp(-F.abs(log_odds)))
    )
    gradient = array(*(avg((prob - label) * a) for a in terms))
    hessian = array(*(avg(prob * (1 - prob) * a * b) for a in terms for b in terms))
    predictions = labelled.withColumn("log_odds", weighted_sum(terms, weights.tolist()))
    means = predictions.agg(avg(loss), gradient, hessian).first()
    return means[0], np.array(means[1]), np.reshape(means[2], (len(terms), len(terms)))


def score_to_probability(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each claim's score and ``fraud_probability``, which is null if there are no labels.

    Isotonic regression calibrates the probability as a non-decreasing step function of the score.
    """
    scores = scored.select(CLAIM, SCORE)
    by_score = _join_labels(scores, reviews).groupBy(SCORE)
    rates = by_score.agg(avg("label").alias("label"), count("*").alias("weight"))
    rates, metrics = snapshot_with_metrics(rates)
    if not metrics["n_rows"]:
        return scores.withColumn("fraud_probability", lit(None).cast("double"))

    model = IsotonicRegression(featuresCol=SCORE, weightCol="weight").fit(rates)
    # The model would interpolate between boundaries, so bucket the scores to get a step function.
    splits = [-math.inf, *model.boundaries.toArray().tolist(), math.inf]
    predictions = model.predictions.toArray().tolist()
    bucketed = Bucketizer(splits=splits, inputCol=SCORE, outputCol="step").transform(
        scores
    )
    probability = lit([predictions[0], *predictions])[col("step").cast("int")]
    return bucketed.select(CLAIM, SCORE, probability.alias("fraud_probability"))


def _join_labels(claims: DataFrame, reviews: DataFrame) -> DataFrame:
    labelled = claims.join(claim_labels(reviews), CLAIM).drop(CLAIM)
    return labelled.withColumn("label", col("label").cast("double"))
