"""Score incoming claims against a snapshot of the baselines from the last full screening."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.sizes import fits_broadcast
from claimsieve.operators.skew import attach
from claimsieve.plans.screening_job import require_single_completed_run
from claimsieve.schemas import CLAIM, PROCEDURE, PROVIDER, SCORE
from claimsieve.screening.features import derive_features, drop_null_claim_ids
from claimsieve.screening.rules import (
    SINGLE_CLAIM_INPUTS,
    compute_procedure_fences,
    single_claim_rules,
    with_fence,
    with_rules,
)
from claimsieve.screening.run import Screening
from claimsieve.screening.scores import (
    ResidualBounds,
    priority_cutoff,
    residual_bounds,
    score_claims,
    with_priority,
)
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.warehouse import Warehouse
from claimsieve.streaming.feeds import submissions
from claimsieve.streaming.sinks import StreamJob, append_once, get_new_records

_BASELINE_TABLES = ("frozen_fences", "frozen_providers", "frozen_limits")


@dataclass(frozen=True)
class Baselines:
    """The reference data and thresholds needed to score a single claim."""

    fences: DataFrame
    providers: DataFrame
    residual_bounds: ResidualBounds
    cutoff: float | None

    @classmethod
    def of(cls, screening: Screening) -> Baselines:
        """Build baselines from an unpublished screening."""
        fences_df = compute_procedure_fences(
            screening.flagged, screening.settings
        ).select(PROCEDURE, "fence")
        providers_df = screening.providers.select(
            PROVIDER, "provider_p95", "risk_score"
        )
        return cls(fences_df, providers_df, screening.residual_bounds, screening.cutoff)

    @classmethod
    def of_published(
        cls, warehouse: Warehouse, settings: Settings = DEFAULTS
    ) -> Baselines:
        """Build baselines from the screening stage tables published in the warehouse."""
        require_single_completed_run(warehouse)
        clean_df = warehouse["claims_clean"].read()
        p95_df = clean_df.groupBy(PROVIDER).agg(
            F.max("provider_p95").alias("provider_p95")
        )
        return cls(
            compute_procedure_fences(clean_df, settings).select(PROCEDURE, "fence"),
            p95_df.join(
                warehouse["provider_risk"].read().select(PROVIDER, "risk_score"),
                PROVIDER,
            ),
            residual_bounds(clean_df),
            priority_cutoff(warehouse["claims_scored"].read(), settings),
        )

    def save(self, warehouse: Warehouse) -> None:
        """Publish the baselines as three tables that share a tag."""
        limits_df = create_literal_df(
            warehouse.spark,
            [(*self.residual_bounds, self.cutoff)],
            "min_residual double, max_residual double, cutoff double",
        )
        dfs = (self.fences, self.providers, limits_df)
        warehouse.replace_together(dict(zip(_BASELINE_TABLES, dfs, strict=True)))

    @classmethod
    def load(cls, warehouse: Warehouse) -> Baselines:
        """Load the saved baselines. A later ``save`` does not affect streams already using them."""
        fences_df, providers_df, limits_df = warehouse.read_together(
            _BASELINE_TABLES
        ).values()
        *bounds, cutoff = limits_df.first()
        return cls(fences_df, providers_df, ResidualBounds(*bounds), cutoff)


def get_submitted_claims(feed_df: DataFrame) -> DataFrame:
    """Return each submitted claim version with the features needed for rules and scoring."""
    claims_df = derive_features(drop_null_claim_ids(submissions(feed_df)))
    return claims_df.select("msg_id", CLAIM, PROVIDER, "sent_at", *SINGLE_CLAIM_INPUTS)


def flag_messages(
    claims_df: DataFrame, fences_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the four single-claim rules to a batch from ``get_submitted_claims``."""
    return with_rules(with_fence(claims_df, fences_df), single_claim_rules(settings))


def score_messages(
    flagged_df: DataFrame, baselines: Baselines, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute scores and priority flags for a batch from ``flag_messages``.

    If the provider table is too large to broadcast, it is first filtered to the batch's providers.
    """
    providers_df = baselines.providers
    if not fits_broadcast(providers_df):
        flagged_df = snapshot(flagged_df)
        providers_df = attach(
            providers_df,
            flagged_df.select(PROVIDER).distinct(),
            [PROVIDER],
            "left_semi",
        )
    enriched_df = attach(flagged_df, providers_df, [PROVIDER])
    scored_df = score_claims(enriched_df, baselines.residual_bounds, settings)
    is_known_provider = col("risk_score").isNotNull().alias("known_provider")
    return with_priority(scored_df, baselines.cutoff).select(
        "msg_id", CLAIM, is_known_provider, "rule_count", SCORE, "is_priority"
    )


class RuleAlerts(StreamJob):
    """Appends every message that violates a rule to ``rule_alerts``."""

    name = "rule_alerts"

    def start(
        self, feed_df: DataFrame, fences_df: DataFrame, settings: Settings = DEFAULTS
    ) -> StreamingQuery:
        """Start checking claim messages, using the stored upcoding thresholds in ``fences_df``."""
        columns = [
            "msg_id",
            CLAIM,
            PROVIDER,
            "sent_at",
            *single_claim_rules(),
            "rule_count",
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            alerts_df = flag_messages(batch_df, fences_df, settings).filter(
                col("rule_count") > 0
            )
            append_once(
                self.table,
                get_new_records(alerts_df.select(*columns), self.table),
                batch_id,
            )

        return self._start(get_submitted_claims(feed_df), process_batch)


class ClaimScoring(StreamJob):
    """Appends the score and priority of every submitted claim version to ``scored_messages``."""

    name = "scored_messages"

    def start(
        self, feed_df: DataFrame, baselines: Baselines, settings: Settings = DEFAULTS
    ) -> StreamingQuery:
        """Start scoring a stream of claim messages."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            flagged_df = flag_messages(
                get_new_records(batch_df, self.table), baselines.fences, settings
            )
            append_once(
                self.table, score_messages(flagged_df, baselines, settings), batch_id
            )

        return self._start(get_submitted_claims(feed_df), process_batch)
