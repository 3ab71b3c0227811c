"""Tests for model holdout accuracy, agreement with reference solutions, and degenerate input."""

import random
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from claimsieve.functions.rows import create_literal_df
from claimsieve.history import screen_history
from claimsieve.models import oddities, queries
from claimsieve.models.segments import segment_providers
from claimsieve.schemas import CLAIM, PAYMENT, PROVIDER, PROVIDER_RISK, SCORE
from claimsieve.screening.features import select_claim_features
from claimsieve.screening.scores import COMPONENTS
from claimsieve.sources.tables import read_reviews
from tests.support import (
    collect_by_key,
    claim,
    run_reference_query,
    make_sample_claims,
    make_review,
    write_data_folder,
)

cached_screen_history = cache(screen_history)


@pytest.fixture(autouse=True)
def share_screenings(monkeypatch):
    monkeypatch.setattr(queries, "screen_history", cached_screen_history)


@pytest.fixture(scope="module")
def labelled(either_dir):
    components = run_reference_query("score_components", either_dir).to_pandas()
    return components.merge(run_reference_query("claim_labels", either_dir).to_pandas())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_ranks_holdout_fraud_without_label_leakage(
    spark, medium_dir, monkeypatch
):
    result = queries.fraud_classifier(spark, medium_dir).toPandas().sort_values(CLAIM)
    holdout = result[result["split"] == "test"]
    assert result["fraud_probability"].between(0, 1).all()
    assert area_under_curve(holdout["fraud_probability"], holdout["label"]) >= 0.7

    is_holdout = col(CLAIM).isin(holdout[CLAIM].tolist())
    reviews = read_reviews(spark, medium_dir)
    flipped_reviews = reviews.withColumn("is_fraud", col("is_fraud") != is_holdout)
    monkeypatch.setattr(queries, "read_reviews", lambda *_: flipped_reviews)
    rerun = queries.fraud_classifier(spark, medium_dir).toPandas().sort_values(CLAIM)
    np.testing.assert_allclose(
        rerun["fraud_probability"], result["fraud_probability"], rtol=1e-9
    )


def test_learned_weights_match_newtons_method(spark, either_dir, labelled):
    x = np.column_stack([np.ones(len(labelled)), labelled[list(COMPONENTS)]])
    y = labelled["label"].to_numpy(float)
    ridge = np.diag([0, 1e-4, 1e-4, 1e-4])
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)
    result = queries.learned_score_weights(spark, either_dir).toPandas()
    assert list(result["term"]) == ["intercept", *COMPONENTS]
    assert set(result["n_labelled"]) == {len(y)}
    np.testing.assert_allclose(result["learned_weight"], weights, rtol=1e-8)
    np.testing.assert_allclose(
        result["log_loss"], -np.log(np.where(y, p, 1 - p)).mean(), rtol=1e-9
    )


def test_probabilities_match_isotonic_min_max_formula(spark, either_dir, labelled):
    by_score = labelled.groupby(SCORE)["label"].agg(["sum", "size"])
    cum_fraud, cum_n = (
        np.concatenate([[0], by_score[name].cumsum()]) for name in ("sum", "size")
    )
    fitted = np.zeros(len(by_score))
    for start in range(len(by_score)):
        means = (cum_fraud[start + 1 :] - cum_fraud[start]) / (
            cum_n[start + 1 :] - cum_n[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    result = queries.score_probability(spark, either_dir).toPandas()
    step_indices = (
        np.searchsorted(by_score.index, result[SCORE], side="right") - 1
    ).clip(0)
    np.testing.assert_allclose(
        result["fraud_probability"], fitted[step_indices], atol=1e-12
    )


def test_payment_model_beats_median_baseline_on_holdout(spark, medium_dir):
    result = queries.expected_payment_model(spark, medium_dir).toPandas()
    payments = result[PAYMENT].astype(float)
    is_test = result["split"] == "test"
    assert (result["expected_payment"] > 0).all() and np.isfinite(
        result["expected_payment"]
    ).all()
    np.testing.assert_allclose(
        result["excess_payment"], payments - result["expected_payment"]
    )
    baseline_mae = (payments[is_test] - payments[~is_test].median()).abs().mean()
    assert result["excess_payment"][is_test].abs().mean() <= 0.5 * baseline_mae


def test_payment_model_ignores_holdout_payments_and_outliers(spark, tmp_path):
    rows = [claim(n, procedure="AB"[n % 2], pay=[10, 200][n % 2]) for n in range(200)]
    rows += [claim(200, procedure="A", pay=10**9), claim(201, pay=0)]
    holdout_fields = {"pay": 7777, "start": "20240101"}
    rows += [
        claim(-1, procedure="A", **holdout_fields),
        claim(-2, procedure="?", **holdout_fields),
    ]
    result = queries.expected_payment_model(
        spark, write_data_folder(tmp_path, claims_raw=rows)
    )
    predictions = collect_by_key(result, "expected_payment")
    assert 201 not in predictions
    assert predictions[-1] == predictions[0] == pytest.approx(10, rel=0.02)
    assert 10 <= predictions[-2] <= 201


def test_segments_are_compact_and_deterministic(spark, either_dir):
    providers = cached_screen_history(spark, either_dir).providers
    result = (
        queries.provider_segments(spark, either_dir).toPandas().sort_values(PROVIDER)
    )
    profile = (
        run_reference_query("provider_risk", either_dir)
        .to_pandas()
        .sort_values(PROVIDER)
        .fillna(0)
    )
    features = np.column_stack([np.log(profile["claims_cnt"]), profile.iloc[:, 2:5]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments, labels = np.unique(result["segment_id"], return_inverse=True)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(len(segments))]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert list(segments) == list(result.groupby("segment_id")[PROVIDER].min())
    assert len(segments) == 6
    np.testing.assert_allclose(
        result["distance"], distances[range(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.5 * (features**2).sum()
    rerun = collect_by_key(
        segment_providers(providers.repartition(3)), "segment_id", PROVIDER
    )
    assert rerun == dict(zip(result[PROVIDER], result["segment_id"]))


def test_few_distinct_profiles_get_one_segment_each(spark):
    rows = [(n, 1 + n % 2, None, 0.1, 1, 0.0) for n in range(5)]
    result = segment_providers(create_literal_df(spark, rows, PROVIDER_RISK.toDDL()))
    assert collect_by_key(result, "segment_id", PROVIDER) == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
        4: 0,
    }
    assert max(collect_by_key(result, "distance", PROVIDER).values()) < 1e-12


def test_injected_outliers_score_highest_and_are_explained(
    spark, tmp_path, table_of, warehouse
):
    rng = random.Random(8)

    def make_claim(clm_id, **overrides):
        kind = clm_id % 3
        defaults = {
            "procedure": f"P{kind}",
            "diagnosis": f"D{kind}",
            "born": "19500101",
        }
        defaults |= {
            "pay": 10**kind * rng.randint(40, 60),
            "start": "20230103",
            "end": "20230103",
        }
        return claim(clm_id, **defaults | overrides)

    outliers = {
        "price": make_claim(-3, pay=2),
        "stay": make_claim(-6, end="20230601"),
        "pairing": make_claim(-9, diagnosis="D1"),
        "timeline": make_claim(-12, died="20220101"),
        "age": make_claim(-15, born="20200101"),
    }
    history = [*map(make_claim, range(900)), *outliers.values()]
    data_dir = write_data_folder(tmp_path, claims_raw=history)
    result = queries.unsupervised_outliers(spark, data_dir, warehouse.location.path)
    top_df = result.orderBy(desc("outlier_score")).limit(len(outliers))
    assert collect_by_key(top_df, "main_oddity") == {
        row[CLAIM]: name for name, row in outliers.items()
    }

    new_claims = select_claim_features(
        table_of([make_claim(0), make_claim(3, pay=10**6)]), *oddities.OUTLIER_COLUMNS
    )
    model = warehouse["claim_surprises"].read()
    scored = oddities.score_outliers(
        oddities.extract_outlier_features(new_claims), model
    )
    scores = collect_by_key(scored, "outlier_score")
    assert scores[0] < 1 and scores[3] > 4


def test_single_class_labels_give_constant_predictions_and_no_weights(spark, tmp_path):
    reviews = [
        make_review(1, 0, 1, True),
        make_review(2, 1, 1, False),
        make_review(3, 2, 1, None),
    ]
    data_dir = write_data_folder(
        tmp_path, claims_raw=make_sample_claims(), claim_reviews=reviews
    )
    predictions = queries.fraud_classifier(spark, data_dir)
    assert collect_by_key(predictions, "label")[1] is False
    assert len(set(collect_by_key(predictions, "fraud_probability").values())) == 1
    assert queries.learned_score_weights(spark, data_dir).isEmpty()
    calibrated = queries.score_probability(spark, data_dir)
    assert set(collect_by_key(calibrated, "fraud_probability").values()) == {0}


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, claims_raw=[claim(1, pay=5, start="20240101")]
    )
    assert queries.score_probability(spark, data_dir).first().fraud_probability is None
    assert (
        queries.expected_payment_model(spark, data_dir).first().expected_payment is None
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_classifier,
        queries.provider_segments,
        queries.unsupervised_outliers,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
