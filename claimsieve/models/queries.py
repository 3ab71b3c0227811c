"""Queries that train and apply the models on the tables in a data directory."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsieve.history import read_claims, screen_history
from claimsieve.models import classifier, oddities, score_fitting
from claimsieve.models.expected_payment import PRICE_COLUMNS, fit_prices, predict_prices
from claimsieve.models.segments import segment_providers
from claimsieve.models.splits import time_split
from claimsieve.operators.scratch import materialise_if_needed, snapshot
from claimsieve.plans.output import get_output_warehouse
from claimsieve.schemas import CLAIM, FROM_DATE, PAYMENT
from claimsieve.sources.tables import read_reviews


def fraud_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each claim's probability of being confirmed as fraud.

    The model is trained on verdicts for services before 2024, saved under ``fraud_classifier`` and
    reloaded to score all claims. ``split`` marks later labelled claims as ``test``, so the model
    can be evaluated on held-out data.
    """
    screening = screen_history(spark, data_dir, *classifier.CLASSIFIER_COLUMNS)
    claims = classifier.with_features(screening.scored, screening.providers)
    claims = classifier.with_label_split(claims, read_reviews(spark, data_dir))
    model_dir = (
        get_output_warehouse(spark, output_dir).location
        / "fraud_classifier"
        / uuid.uuid4().hex
    )
    classifier.train_classifier(claims).save(model_dir.path)
    predictions = classifier.predict_fraud(
        claims, LogisticRegressionModel.load(model_dir.path)
    )
    return predictions.select(CLAIM, "split", "label", "fraud_probability")


def learned_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually set score weights with weights fitted to the review verdicts.

    Fits a logistic regression on all verdicts and returns one row for the intercept and one per
    score component, with both weights. The result is empty unless both classes are present.
    """
    scored = screen_history(spark, data_dir).scored
    return score_fitting.learn_weights(scored, read_reviews(spark, data_dir))


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate anomaly scores to fraud probabilities, for cost-benefit analysis of reviews.

    Returns one row per claim. Calibration uses isotonic regression on the verdicts, so the review
    queue order is preserved.
    """
    scored = screen_history(spark, data_dir).scored
    return score_fitting.score_to_probability(scored, read_reviews(spark, data_dir))


def expected_payment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the expected and excess payment for each paid claim.

    The model is fitted on services before 2024 using procedure, diagnosis, length of stay, state
    and patient attributes, but never the provider. It is saved as ``price_effects`` and reloaded
    to price all paid claims.
    """
    claims = read_claims(spark, data_dir, FROM_DATE, PAYMENT, *PRICE_COLUMNS)
    claims = materialise_if_needed(
        claims.filter(col(PAYMENT) > 0).withColumn("split", time_split())
    )
    effects_table = get_output_warehouse(spark, output_dir)["price_effects"]
    effects_table.replace(fit_prices(claims.filter(col("split") == "train")))
    predictions = predict_prices(claims, effects_table.read())
    return predictions.select(
        CLAIM, "split", PAYMENT, "expected_payment", "excess_payment"
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into segments and surface outliers.

    Providers are clustered into six segments by volume, median payment, flag rate and variety.
    Returns one row per provider, with its distance from the segment centroid. Segments are
    deterministic across runs.
    """
    return segment_providers(screen_history(spark, data_dir).providers)


def unsupervised_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score claims for anomalies that the rules do not cover. No labels are required.

    Returns one row per claim with its ``outlier_score`` and ``main_oddity``, the top contributing
    feature: price, length of stay, patient age, code pairing, weekday or timeline. The model is
    saved as ``claim_surprises``.
    """
    claims = read_claims(spark, data_dir, *oddities.OUTLIER_COLUMNS)
    features = snapshot(oddities.extract_outlier_features(claims))
    model_table = get_output_warehouse(spark, output_dir)["claim_surprises"]
    model_table.replace(oddities.fit_surprisal_model(features))
    return oddities.score_outliers(features, model_table.read())
