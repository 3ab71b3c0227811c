"""Year-over-year provider risk scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from claimsieve.operators.scratch import snapshot
from claimsieve.schemas import FROM_DATE, PAYMENT, PROCEDURE, PROVIDER
from claimsieve.screening.providers import score_providers, with_published_count
from claimsieve.screening.rules import flag_claims
from claimsieve.settings import DEFAULTS, Settings

_YEAR_COLUMN = "claim_year"


def compute_risk_by_year(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score providers independently for each service year. All years share the same stages."""
    claims_with_year = claims.dropna(subset=FROM_DATE).withColumn(
        _YEAR_COLUMN, year(FROM_DATE)
    )
    flagged = flag_claims(claims_with_year, settings, [_YEAR_COLUMN])
    flagged = snapshot(
        flagged.select(_YEAR_COLUMN, PROVIDER, PROCEDURE, PAYMENT, "rule_count")
    )
    previous_year_window = (
        Window.partitionBy(PROVIDER).orderBy(_YEAR_COLUMN).rangeBetween(-1, -1)
    )
    return with_published_count(
        score_providers(flagged, settings, [_YEAR_COLUMN])
    ).select(
        PROVIDER,
        _YEAR_COLUMN,
        "claims_cnt",
        "flag_rate",
        "risk_score",
        F.max("risk_score").over(previous_year_window).alias("risk_score_before"),
    )
