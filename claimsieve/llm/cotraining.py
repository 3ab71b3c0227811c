"""A quality classifier trained by co-training (Blum and Mitchell, COLT 1998).

One logistic regression model uses a document's text, the other its metadata. In each round, both
score every unlabelled document, and each trains on a sample of the other's high-confidence
pseudo-labels. A quarter of the true labels is held out to calibrate and weight the two views.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrow_udf,
    col,
    exp,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import NumericType

from claimsieve.llm.columns import evaluate_once, null_to_empty
from claimsieve.llm.examples import bounded_sample, sample_labelled_docs
from claimsieve.operators.scratch import snapshot

_TEACHER_TO_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}
_WORD_BUCKETS = 32
_METADATA_BUCKETS = 128
# Bytes are counted by class: one per punctuation mark, with the rest grouped by character type.
_SYMBOL_BYTES = b"\n !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_BYTE_PREDICATES = (bytes.isupper, bytes.islower, bytes.isdigit, bytes.isascii)
_BYTE_CLASS = np.unique(
    [
        [
            _SYMBOL_BYTES.find(b),
            *(predicate(bytes([b])) for predicate in _BYTE_PREDICATES),
        ]
        for b in range(256)
    ],
    axis=0,
    return_inverse=True,
)[1].ravel()


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each model uses up to ``max_examples`` true labels, plus up to ``per_round`` additional
    pseudo-labels in each round.
    """

    rounds: int = 3
    confidence: float = 0.9
    per_round: int = 1_000
    pseudo_label_share: float = 0.05
    max_examples: int = 20_000


class TrainingExamples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


class LinearModel(NamedTuple):
    """A model whose log-odds are linear in the features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def log_odds_column(self, features: Column | str) -> Column:
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang", "n_chars"),
    plan: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on the ``quality`` column of ``labels`` and score every row of ``docs``.

    Returns ``doc_id``, ``score`` (the probability of good quality), ``kept`` (score >= 0.5) and the
    per-view ``content_score`` and ``metadata_score``. Null metadata is treated as its own category,
    texts are not truncated, and duplicate rows get the same score. Rows with a null id are scored
    but treated as unlabelled. If there are no labels, every score is 0.5.
    """
    content = arrow_udf(_content_features, "array<float>")(
        null_to_empty("text").cast("binary")
    )
    metadata = _metadata_features(docs, metadata_columns)
    views = snapshot(
        docs.select("doc_id", content.alias("content"), metadata.alias("metadata"))
    )
    labelled = sample_labelled_docs(views, labels, "quality", plan.max_examples)
    labelled = labelled.withColumn("lot", xxhash64("doc_id")).toArrow().sort_by("lot")

    view_log_odds, combined_log_odds = dict.fromkeys(
        _TEACHER_TO_STUDENT_VIEW, lit(0.0)
    ), lit(0.0)
    if len(labelled):
        labelled_ids = labels.filter(col("quality").isNotNull()).select("doc_id")
        models, combiner = _co_train(
            labelled, snapshot(views.join(labelled_ids, "doc_id", "anti")), plan
        )
        view_log_odds = {
            view: model.log_odds_column(view) for view, model in models.items()
        }
        combined_log_odds = combiner.log_odds_column(array(*view_log_odds))
    return views.withColumns(view_log_odds).select(
        "doc_id",
        _sigmoid(combined_log_odds).alias("score"),
        (combined_log_odds >= 0).alias("kept"),
        *(_sigmoid(col(view)).alias(f"{view}_score") for view in view_log_odds),
    )


def _co_train(
    labelled: pa.Table, unlabelled: DataFrame, plan: CoTrainingConfig
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Train a calibrated model per view and a model that combines their log-odds."""
    holdout, training = labelled[: len(labelled) // 4], labelled[len(labelled) // 4 :]
    holdout = holdout if len(holdout) else training
    train_sets = {
        view: [_build_examples(training, view)] for view in _TEACHER_TO_STUDENT_VIEW
    }

    def fit_models() -> dict[str, LinearModel]:
        return {
            view: _fit_view(train_sets[view], _build_examples(holdout, view))
            for view in _TEACHER_TO_STUDENT_VIEW
        }

    models, log_odds_threshold = fit_models(), log(
        plan.confidence / (1 - plan.confidence)
    )
    for round_no in range(plan.rounds):
        for teacher, student in _TEACHER_TO_STUDENT_VIEW.items():
            log_odds = models[teacher].log_odds_column(teacher)
            confident = unlabelled.filter(F.abs(log_odds) >= log_odds_threshold)
            sampled = bounded_sample(confident, plan.per_round, round_no)
            pseudo_labelled = sampled.select(
                student, (log_odds > 0).cast("int").alias("label")
            ).toArrow()
            if len(pseudo_labelled):
                weight = min(
                    1.0, plan.pseudo_label_share * len(training) / len(pseudo_labelled)
                )
                train_sets[student].append(
                    _build_examples(pseudo_labelled, student, weight)
                )
        models = fit_models()

    view_log_odds = [
        model.log_odds(_build_examples(holdout, view).features)
        for view, model in models.items()
    ]
    stacked = _build_examples(holdout, "content")._replace(
        features=np.column_stack(view_log_odds)
    )
    return models, _fit_logistic(stacked, expected=np.array([1.0, 0.0]))


def _build_examples(
    table: pa.Table, view: str, weight: float = 1.0
) -> TrainingExamples:
    features = table[view].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    return TrainingExamples(
        features, table["label"].to_numpy(), np.full(len(table), weight)
    )


def _fit_view(
    train_sets: list[TrainingExamples], holdout: TrainingExamples
) -> LinearModel:
    """Fit on standardised features, then calibrate on the holdout set (Platt scaling)."""
    training = TrainingExamples(*map(np.concatenate, zip(*train_sets)))
    mean = training.features.mean(axis=0)
    scale = training.features.std(axis=0) + 0.01
    standardised = training._replace(features=(training.features - mean) / scale)
    fitted = _fit_logistic(standardised, expected=np.zeros(len(mean)))
    weights = fitted.weights / scale
    uncalibrated = LinearModel(weights, fitted.bias - mean @ weights)
    calibration_set = holdout._replace(
        features=uncalibrated.log_odds(holdout.features)[:, None]
    )
    (slope,), intercept = _fit_logistic(calibration_set, expected=np.ones(1))
    return LinearModel(
        slope * uncalibrated.weights, float(slope * uncalibrated.bias + intercept)
    )


def _fit_logistic(
    examples: TrainingExamples, expected: np.ndarray, l2_penalty: float = 2.0
) -> LinearModel:
    """Fit logistic regression by damped Newton steps, with an L2 penalty centred on ``expected``."""
    features, labels, sample_weights = examples
    design = np.column_stack([features, np.ones(len(labels))])
    prior = np.append(expected, 0.0)

    def loss(coefs: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
        return sample_weights @ log_losses + l2_penalty / 2 * np.sum(
            (coefs - prior) ** 2
        )

    coefs = prior
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        gradient = design.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(coefs)), gradient)
        coefs = min((coefs - step / 4**n for n in range(5)), key=loss)
        if step @ gradient < 1e-4:
            break
    return LinearModel(coefs[:-1], float(coefs[-1]))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _metadata_features(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    """Encode metadata as hashed indicator features, binning numeric values on a log2 scale."""
    buckets = []
    for field in docs.select(*metadata_columns).schema:
        value = col(field.name)
        if isinstance(field.dataType, NumericType):
            value = floor(log2(value.cast("double") + 1))
        buckets.append(pmod(xxhash64(lit(field.name), value), lit(_METADATA_BUCKETS)))
    all_buckets = sequence(lit(0).cast("long"), lit(_METADATA_BUCKETS - 1))
    return evaluate_once(
        array(*buckets).cast("array<long>"),
        lambda active: transform(
            all_buckets, lambda bucket: array_contains(active, bucket).cast("float")
        ),
    )


def _content_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_featurize_text(text.as_py()) for text in texts], pa.list_(pa.float32())
    )


def _featurize_text(text: bytes) -> np.ndarray:
    """Compute features from byte-class frequencies, hashed word frequencies and repetition rates."""
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.int64)
    n_words = max(len(word_hashes), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    bigrams = word_hashes[1:] * 31 + word_hashes[:-1]
    five_grams = np.diff(word_hashes, 4)
    repeat_rates = [
        np.sum(np.diff(np.sort(ngrams)) == 0) / n_words
        for ngrams in (word_hashes, bigrams, five_grams)
    ]
    feature_groups = [
        np.bincount(_BYTE_CLASS, byte_counts) / max(len(text), 1),
        np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / n_words,
        [*repeat_rates, np.sum(np.diff(word_hashes) == 0) / n_words, 1 / n_words],
    ]
    return np.sqrt(np.concatenate(feature_groups), dtype=np.float32)
