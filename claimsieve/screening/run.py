"""The full screening pipeline as DataFrames, for analyses that do not publish stage outputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from claimsieve.operators.scratch import materialise_if_needed, snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, PAYMENT, PROCEDURE, PROVIDER, RULES
from claimsieve.screening import features, scores
from claimsieve.screening.providers import score_providers
from claimsieve.screening.rules import RULE_INPUTS, flag_claims, with_flags
from claimsieve.settings import DEFAULTS, Settings


class Screening:
    """Screening pipeline for a raw claims table. Each step runs once, on first access.

    Flags and scores are added as columns of a single DataFrame, which avoids joins on the claim ID.
    It always includes the claim ID, provider, procedure and payment. ``carry`` lists additional
    feature or raw columns to pass through; listing fewer reduces shuffle size.
    """

    def __init__(
        self,
        raw: DataFrame,
        settings: Settings = DEFAULTS,
        carry: Sequence[str] = features.FEATURES,
    ):
        self._rows = raw
        self.settings = settings
        self._columns = _distinct([PROVIDER, PROCEDURE, PAYMENT, *carry])

    @cached_property
    def flagged(self) -> DataFrame:
        """One row per claim, with the five rule flags and ``rule_count``."""
        if self.settings.strict:
            features.validate_raw_claims(
                self._rows, features.find_duplicate_ids(self._rows)
            )
        claims = features.select_claim_features(
            self._rows, *_distinct([*self._columns, *RULE_INPUTS])
        )
        flagged = flag_claims(claims, self.settings)
        return snapshot(flagged.select(CLAIM, *self._columns, *RULES, "rule_count"))

    @cached_property
    def providers(self) -> DataFrame:
        """One row per provider, with its profile, scaled metrics and ``risk_score``."""
        return score_providers(self.flagged, self.settings)

    @cached_property
    def residual_bounds(self) -> scores.ResidualBounds:
        """The residual range, computed from each provider's minimum and maximum payments."""
        min_max_payments = self.providers.withColumn(PAYMENT, explode("payment_range"))
        return scores.residual_bounds(min_max_payments)

    @cached_property
    def scored(self) -> DataFrame:
        """The flagged claims with their score components, score and fixed-threshold priority."""
        providers = self.providers.select(PROVIDER, "provider_p95", "risk_score")
        scoring_inputs = materialise_if_needed(
            attach(self.flagged, providers, [PROVIDER])
        )
        return scores.score_claims(scoring_inputs, self.residual_bounds, self.settings)

    @cached_property
    def cutoff(self) -> float | None:
        """The minimum score for a priority claim, or None if there are no claims."""
        return scores.priority_cutoff(self.scored, self.settings)

    @cached_property
    def claims(self) -> DataFrame:
        """The final output: scored claims with the calibrated ``is_priority`` flag."""
        return scores.with_priority(self.scored, self.cutoff)


class ResumedScreening(Screening):
    """A screening that resumes from the stored ``claims_clean`` and ``rule_flags`` tables."""

    def __init__(
        self,
        clean_claims: DataFrame,
        flags: DataFrame,
        settings: Settings = DEFAULTS,
        carry: Sequence[str] = features.FEATURES,
    ):
        super().__init__(clean_claims, settings, carry)
        self._flags = flags

    @cached_property
    def flagged(self) -> DataFrame:
        return materialise_if_needed(
            with_flags(self._rows.select(CLAIM, *self._columns), self._flags)
        )


def _distinct(columns: Sequence[str]) -> list[str]:
    return [column for column in dict.fromkeys(columns) if column != CLAIM]
