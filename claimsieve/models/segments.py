"""Cluster providers by billing profile and measure each one's distance from its centroid."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
)

from claimsieve.errors import DataQualityError
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.ordered import with_row_number
from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import PROVIDER

log = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("volume", "price", "flags", "variety")
_POINTS_PER_TASK = 500_000
_MIN_TASKS = 4
_MAX_ATTEMPTS = 5
# Quality targets: the fraction of providers nearest their own centroid, and unexplained variance.
_MIN_CONVERGED_FRACTION = 0.98
_MAX_UNEXPLAINED_VARIANCE = 0.5


def segment_providers(
    providers: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each provider's ``segment_id`` (lowest member ID) and ``distance`` to its centroid."""
    points = _standardise_features(providers)
    distinct = points.groupBy(*_FEATURE_COLUMNS).agg(count("*").alias("weight"))
    distinct, metrics = snapshot_with_metrics(distinct)
    if metrics["n_rows"] <= n_segments:
        assigned = with_row_number(distinct, _FEATURE_COLUMNS, "segment")
    else:
        assigned = _run_kmeans(distinct, metrics["n_rows"], n_segments, seed)

    members = snapshot(
        attach(
            points,
            assigned.select(*_FEATURE_COLUMNS, "segment"),
            _FEATURE_COLUMNS,
            "inner",
        )
    )
    segments = members.groupBy("segment").agg(
        F.min(PROVIDER).alias("segment_id"),
        *(avg(name).alias(f"mean_{name}") for name in _FEATURE_COLUMNS),
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in _FEATURE_COLUMNS)
    )
    joined = attach(members, segments, ["segment"], "inner")
    return joined.select(
        PROVIDER, "risk_score", "segment_id", distance.alias("distance")
    )


def _standardise_features(providers: DataFrame) -> DataFrame:
    """Scale the four features to zero mean and unit variance; a constant feature becomes 0."""
    features = [F.log("claims_cnt"), "median_payment", "flag_rate", "unique_hcpcs_cnt"]
    values = [or_zero(feature).cast("double") for feature in features]
    moments = providers.agg(*(array(avg(v), stddev_pop(v)) for v in values)).first()
    scaled_features = []
    for name, value, stats in zip(_FEATURE_COLUMNS, values, moments, strict=True):
        # The last digits depend on summation order, so round them off to keep runs reproducible.
        mean, stddev = (float(f"{stat or 0:.12g}") for stat in stats)
        scaled_features.append(
            or_zero(try_divide(value - mean, lit(stddev))).alias(name)
        )
    return providers.select(PROVIDER, "risk_score", *scaled_features)


def _run_kmeans(
    points: DataFrame, n_points: int, n_segments: int, seed: int
) -> DataFrame:
    """Run weighted k-means with fixed partitioning and row order, as both affect initialisation."""
    n_partitions = max(_MIN_TASKS, math.ceil(n_points / _POINTS_PER_TASK))
    partitioned = points.repartition(
        n_partitions, *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    vectors = partitioned.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    kmeans = KMeans(
        k=n_segments, weightCol="weight", predictionCol="segment", maxIter=100
    )
    attempts = []
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setTol(0.002 / 10**attempt).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            assigned = snapshot(model.transform(vectors).drop("features"))
            attempts.append((_quality_shortfall(assigned), assigned))
            if attempts[-1][0] <= 0:
                return assigned
    if not attempts:
        raise DataQualityError(f"The providers do not fall into {n_segments} segments")
    shortfall, best = min(attempts, key=lambda result: result[0])
    log.warning(
        "The best of %d segmentations misses its targets by %.3f",
        _MAX_ATTEMPTS,
        shortfall,
    )
    return best


def _quality_shortfall(assigned: DataFrame) -> float:
    """Return the larger shortfall against the two quality targets; at most 0 if both are met."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - coord) ** 2
            for name, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )

    centroids = assigned.groupBy("segment").agg(
        array(*(weighted_mean(col(name)) for name in _FEATURE_COLUMNS))
    )
    distances = array(
        *(squared_distance(centroid) for _, centroid in sorted(centroids.collect()))
    )
    assigned_distance = distances[col("segment")]
    converged_fraction = weighted_mean(
        (assigned_distance <= array_min(distances)).cast("double")
    )
    unexplained_variance = weighted_mean(assigned_distance) / weighted_mean(
        squared_distance([0.0] * len(_FEATURE_COLUMNS))
    )
    return max(
        assigned.agg(
            _MIN_CONVERGED_FRACTION - converged_fraction,
            unexplained_variance - _MAX_UNEXPLAINED_VARIANCE,
        ).first()
    )
