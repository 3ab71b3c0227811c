"""Predict the probability that a review confirms a claim as fraud, based on past verdicts."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    greatest,
    lit,
    log1p,
    when,
)

from claimsieve.functions.scaling import or_zero
from claimsieve.models.splits import FIRST_TEST_DAY, time_split
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.operators.skew import attach
from claimsieve.reports.verdicts import claim_labels
from claimsieve.schemas import CLAIM, FROM_DATE, PAYMENT, PROCEDURE, PROVIDER, RULES
from claimsieve.screening.features import payment_to_p95

# Claim columns the classifier requires in addition to the screening columns.
CLASSIFIER_COLUMNS = (FROM_DATE, "los_days")


def with_features(scored: DataFrame, providers: DataFrame) -> DataFrame:
    """Add a ``features`` vector of rule flags and payment, length-of-stay and provider features."""
    provider_stats = providers.select(PROVIDER, "flag_rate", "claims_cnt")
    mean_log_payments = scored.groupBy(PROCEDURE).agg(
        avg(_clipped_log1p(PAYMENT).cast("decimal(9,6)"))
    )
    claims = attach(scored, mean_log_payments.toDF(PROCEDURE, "usual"), [PROCEDURE])
    claims = attach(claims, provider_stats, [PROVIDER])
    return claims.withColumn(
        "features", array_to_vector(array(*map(or_zero, _feature_columns())))
    )


def with_label_split(
    claims: DataFrame, reviews: DataFrame, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Add each claim's ``label`` and ``split`` (train, test or unlabelled)."""
    split = when(col("label").isNull(), "unlabelled").otherwise(
        time_split(first_test_day)
    )
    return claims.join(claim_labels(reviews), CLAIM, "left").withColumn("split", split)


def train_classifier(
    claims: DataFrame, reg_param: float = 0.02
) -> LogisticRegressionModel:
    """Fit a logistic regression model on the ``train`` split.

    If either class is missing, fall back to a constant model that predicts 0.5 for every claim.
    """
    label = col("label").cast("double").alias("label")
    train_df = claims.filter(col("split") == "train").select("features", label)
    train_df, label_range = snapshot_with_metrics(
        train_df, low=F.min("label"), high=F.max("label")
    )
    if label_range["low"] == label_range["high"]:
        zero_vector = array_to_vector(
            array_repeat(lit(0.0), len(_feature_columns()))
        ).alias("features")
        train_df = claims.sparkSession.range(2).select(
            zero_vector, col("id").alias("label")
        )
    return LogisticRegression(regParam=reg_param).fit(train_df)


def predict_fraud(claims: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``fraud_probability`` to claims. Requires the ``features`` column."""
    probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
    return model.transform(claims).select(*claims.columns, probability)


def _feature_columns() -> list[Column]:
    log_markup = _clipped_log1p(PAYMENT) - col("usual")
    return [
        *(col(rule).cast("int") for rule in RULES),
        _clipped_log1p(PAYMENT),
        _clipped_log1p(payment_to_p95()),
        greatest(log_markup, lit(0.0)),
        _clipped_log1p("los_days"),
        col("s_prisk"),
        col("flag_rate"),
        _clipped_log1p("claims_cnt"),
    ]


def _clipped_log1p(value: Column | str) -> Column:
    return log1p(greatest(value, lit(0)))
