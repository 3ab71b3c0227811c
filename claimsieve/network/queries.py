"""Entry points that run the network analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.history import read_claims, screen_history
from claimsieve.network import links
from claimsieve.network.communities import rank_communities
from claimsieve.network.handoffs import find_handoffs
from claimsieve.network.peers import find_nearest_peers
from claimsieve.network.propagation import propagate_risk
from claimsieve.schemas import FROM_DATE, PATIENT, PAYMENT, PROCEDURE, PROVIDER
from claimsieve.sources.tables import read_reviews


def provider_shared_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network of providers who bill for the same patients.

    Returns one row per provider pair with at least five shared patients, with each provider's
    patient count and the pair's Jaccard similarity. The result is exact for providers of any size.
    """
    return links.shared_patients(read_claims(spark, data_dir, PROVIDER, PATIENT))


def provider_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible fraud rings: providers who appear to bill from the same patient list.

    Two providers are linked if they have at least five shared patients and a Jaccard similarity of
    at least 0.3. Returns one row per linked provider, with the size, patient count and total paid
    of its ring (connected component).
    """
    return links.find_rings(read_claims(spark, data_dir, PROVIDER, PATIENT, PAYMENT))


def fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's graph distance to confirmed fraud, as leads for investigators.

    A provider is confirmed if reviews found at least three of its claims fraudulent. Edges require
    at least two shared patients and a Jaccard similarity of at least 0.05. Returns one row per
    provider with the nearest confirmed provider and hop count; both are null if there is no path.
    """
    claims = read_claims(spark, data_dir, PROVIDER, PATIENT)
    return links.compute_fraud_distance(claims, read_reviews(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk to identify providers whose neighbours are riskier than they are.

    Returns one row per provider. ``network_risk`` gives equal weight to its own risk score and the
    network risk of the providers its patients visit.
    """
    screening = screen_history(spark, data_dir, PATIENT)
    return propagate_risk(screening.flagged, screening.providers)


def provider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the network into communities so that audits can target groups of providers.

    Returns one row per provider with its community's size, claim count and flag rate.
    ``community_rank`` is 1 for the community with the highest flag rate.
    """
    return rank_communities(screen_history(spark, data_dir, PATIENT).flagged)


def similar_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peers to compare a provider with when no specialty is recorded.

    Returns up to five peers for each provider with at least 20 claims, ranked by cosine similarity
    of claim counts per procedure. Similarities are exact, but the search is approximate and may
    miss a slightly closer peer.
    """
    return find_nearest_peers(read_claims(spark, data_dir, PROVIDER, PROCEDURE))


def patient_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers that steer patients to one another, which may indicate referral kickbacks.

    Returns one row per directed provider pair where at least three patients went directly from the
    sender to the receiver within a week, with the pair's share of all the sender's handoffs.
    """
    return find_handoffs(
        read_claims(spark, data_dir, PATIENT, PROVIDER, FROM_DATE, PAYMENT)
    )
