"""The five stages of a screening run. Each reads stored tables and produces one stage table.

Output is validated before it is published, so a failure leaves the previous version in place.
"""

from pyspark.sql import DataFrame

from claimsieve import schemas
from claimsieve.errors import DataQualityError
from claimsieve.operators.parallel import run_in_parallel
from claimsieve.operators.scratch import materialise_if_needed, scratch_path, store
from claimsieve.operators.skew import attach
from claimsieve.quality.keys import require_primary_key
from claimsieve.schemas import CLAIM, PAYMENT, PROCEDURE, PROVIDER
from claimsieve.screening import features, scores
from claimsieve.screening.providers import score_providers, with_published_count
from claimsieve.screening.rules import RULE_INPUTS, flag_claims, with_flags
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.versioned import Version
from claimsieve.sources.warehouse import Warehouse

# Schema of each stage table; the first column is the primary key.
STAGE_TABLES = {
    "claims_clean": schemas.CLAIMS_CLEAN,
    "rule_flags": schemas.RULE_FLAGS,
    "provider_risk": schemas.PROVIDER_RISK,
    "claims_scored": schemas.CLAIMS_SCORED,
}
# Columns needed to score providers and claims, in addition to the rule flags.
_SCORING_INPUTS = (PROVIDER, PROCEDURE, PAYMENT, *features.BASELINE_POINTS)


def write_stage_table(warehouse: Warehouse, name: str, rows: DataFrame) -> Version:
    """Write an unpublished stage table with its declared schema and validate its primary key."""
    table = warehouse[name]
    schema = STAGE_TABLES[name]
    staged = table.stage(schemas.conform(rows, schema), key=schema.names[0])
    require_primary_key(table.read(staged), schema.names[0], name)
    return staged


class StageBuilder:
    """Builds a warehouse's stage tables. Each stage returns a validated, unpublished version.

    ``flag`` materialises the scoring inputs with the flags in the scratch scope where the builder
    was created, so later stages avoid a join on claim id. The join is only needed when a run
    resumes after that stage.

    ``base_df`` is ``raw`` without its correction overlay, if it has one.
    """

    def __init__(
        self,
        raw: DataFrame,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        base_df: DataFrame | None = None,
    ):
        self.raw = raw
        self.loaded = raw if base_df is None else base_df.select(*raw.columns)
        self.warehouse = warehouse
        self.settings = settings
        self._carried_path = scratch_path(warehouse.spark, "flagged")
        self._carried: DataFrame | None = None

    def clean(self) -> Version:
        """Build ``claims_clean``, routing all rows with duplicate ids to ``quarantined_claims``."""
        duplicate_ids = materialise_if_needed(features.find_duplicate_ids(self.raw))
        if self.settings.strict:
            features.validate_raw_claims(self.raw, duplicate_ids)
        quarantine = self.warehouse["quarantined_claims"]
        clean_version, quarantine_version = run_in_parallel(
            self.warehouse.spark,
            lambda: self._stage(
                "claims_clean", features.clean_claims(self.raw, duplicate_ids)
            ),
            # Corrected ids are always unique, so these rows need no join to the corrections.
            lambda: quarantine.stage(
                features.filter_by_claim_ids(self.loaded, duplicate_ids)
            ),
        )
        quarantine.publish(quarantine_version)
        return clean_version

    def flag(self) -> Version:
        """Build ``rule_flags`` by applying the fraud rules to the cleaned claims."""
        input_cols = dict.fromkeys([CLAIM, *RULE_INPUTS, *_SCORING_INPUTS])
        flagged = flag_claims(
            self._read("claims_clean").select(*input_cols), self.settings
        )
        flagged = flagged.select(*schemas.RULE_FLAGS.names, *_SCORING_INPUTS)
        self._carried, _ = store(flagged, self._carried_path)
        return self._stage_per_claim("rule_flags", self._carried)

    def rate_providers(self) -> Version:
        """Build ``provider_risk`` from the claims and their rule flags."""
        claims = self._flagged(*_SCORING_INPUTS)
        providers = with_published_count(score_providers(claims, self.settings))
        return self._stage("provider_risk", providers)

    def score(self) -> Version:
        """Build ``claims_scored``, assigning priority with the fixed threshold."""
        bounds = scores.residual_bounds(self._read("claims_clean"))
        risk = self._read("provider_risk").select(PROVIDER, "risk_score")
        claims = attach(
            self._flagged(PROVIDER, PAYMENT, "provider_p95"), risk, [PROVIDER]
        )
        scored = scores.score_claims(claims, bounds, self.settings)
        return self._stage_per_claim("claims_scored", scored)

    def calibrate(self) -> Version:
        """Rewrite ``claims_scored``, assigning priority with a score percentile cutoff."""
        calibrated = scores.calibrate(self._read("claims_scored"), self.settings)
        return self._stage_per_claim("claims_scored", calibrated)

    def _read(self, name: str) -> DataFrame:
        return self.warehouse[name].read()

    def _flagged(self, *columns: str) -> DataFrame:
        if self._carried is not None:
            return self._carried.select(*schemas.RULE_FLAGS.names, *columns)
        claims = self._read("claims_clean").select(CLAIM, *columns)
        return with_flags(claims, self._read("rule_flags"))

    def _stage(self, name: str, rows: DataFrame) -> Version:
        return write_stage_table(self.warehouse, name, rows)

    def _stage_per_claim(self, name: str, rows: DataFrame) -> Version:
        """Write a table that must have exactly one row per cleaned claim.

        The primary key of ``claims_clean`` is already validated, so a matching row count and key
        checksum validate this table's key without another shuffle.
        """
        staged = self.warehouse[name].stage(
            schemas.conform(rows, STAGE_TABLES[name]), key=CLAIM
        )
        expected = self.warehouse["claims_clean"].published()
        if (staged.n_rows, staged.key_digest) != (expected.n_rows, expected.key_digest):
            raise DataQualityError(
                f"The {staged.n_rows} ids of {name} are not the {expected.n_rows} of claims_clean"
            )
        return staged
