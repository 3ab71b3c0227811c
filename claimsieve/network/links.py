"""Build the shared-patient provider graph, find rings and compute distances to known fraud."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from claimsieve.functions.money import total_paid
from claimsieve.operators.graph import connected_components, find_nearest_sources
from claimsieve.operators.scratch import materialise_if_needed, snapshot
from claimsieve.operators.set_overlap import find_overlapping_sets
from claimsieve.operators.skew import attach
from claimsieve.reports.verdicts import claim_labels
from claimsieve.schemas import CLAIM, PATIENT, PROVIDER


def care_relations(claims: DataFrame) -> DataFrame:
    """Materialise the distinct, non-null provider-patient pairs in the claims."""
    return snapshot(claims.select(PROVIDER, PATIENT).dropna().distinct())


def build_provider_edges(
    claims: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return provider pairs ``a < b`` whose patient overlap meets both thresholds."""
    return find_overlapping_sets(
        care_relations(claims).toDF("owner", "item"), min_shared, min_jaccard
    )


def shared_patients(claims: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return provider pairs with at least ``min_shared`` patients in common."""
    shared = col("shared")
    size_a = col("size_a")
    size_b = col("size_b")
    return build_provider_edges(claims, min_shared, Fraction(0)).select(
        col("a").alias("provider_a"),
        col("b").alias("provider_b"),
        shared.alias("shared_patients"),
        size_a.alias("patients_a"),
        size_b.alias("patients_b"),
        (shared / (size_a + size_b - shared)).alias("jaccard"),
    )


def find_rings(
    claims: DataFrame, min_shared: int = 5, min_jaccard: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Group providers with high patient overlap into rings (connected components) with totals."""
    claims = materialise_if_needed(claims)
    edges = build_provider_edges(claims, min_shared, min_jaccard)
    members = materialise_if_needed(
        connected_components(edges).toDF(PROVIDER, "ring_id")
    )
    rings = (
        attach(claims, members, [PROVIDER], "inner")
        .groupBy("ring_id")
        .agg(
            count_distinct(PROVIDER).alias("ring_size"),
            count_distinct(PATIENT).alias("ring_patients"),
            total_paid().alias("ring_paid"),
        )
    )
    return attach(members, rings, ["ring_id"], "inner").select(PROVIDER, *rings.columns)


def compute_fraud_distance(
    claims: DataFrame,
    reviews: DataFrame,
    min_confirmed: int = 3,
    min_shared: int = 2,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return each provider's hop count to the nearest confirmed provider, or null if unreachable.

    A provider is confirmed if it has at least ``min_confirmed`` fraudulent claims.
    """
    claims = materialise_if_needed(claims)
    fraudulent = claims.join(claim_labels(reviews).filter("label"), CLAIM).dropna(
        subset=PROVIDER
    )
    fraud_counts = fraudulent.groupBy(col(PROVIDER).alias("node")).count()
    confirmed = fraud_counts.filter(col("count") >= min_confirmed).select("node")
    nearest = find_nearest_sources(
        build_provider_edges(claims, min_shared, min_jaccard), confirmed
    )
    nearest = nearest.select("node", "hops", "source").toDF(
        PROVIDER, "hops", "nearest_confirmed"
    )
    return claims.select(PROVIDER).dropna().distinct().join(nearest, PROVIDER, "left")
