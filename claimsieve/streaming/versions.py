"""Streaming jobs that maintain the latest version of each claim across corrections and voids.

The tables store each claim's latest message, including voids. Late-arriving older versions and
redelivered messages are therefore no-ops, and these streams need no state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from claimsieve.operators.parallel import run_in_parallel
from claimsieve.operators.scratch import snapshot_with_metrics
from claimsieve.operators.skew import attach
from claimsieve.plans.corrections import quarantine_unkeyed_messages, winning_messages
from claimsieve.schemas import CLAIM, CLAIMS_RAW, FROM_DATE, THRU_DATE, VERSION_ORDER
from claimsieve.screening.features import derive_features
from claimsieve.screening.rules import CASE_KEY, overlaps_previous, with_previous_claim
from claimsieve.sources.keyed import KeyedTable
from claimsieve.sources.versioned import Table
from claimsieve.streaming.feeds import submissions
from claimsieve.streaming.sinks import StreamJob

# Message columns required by the overlap rule.
_OVERLAP_MESSAGE_COLUMNS = (
    CLAIM,
    *VERSION_ORDER,
    "is_void",
    *CASE_KEY,
    FROM_DATE,
    THRU_DATE,
)
_CASE_LOOKUP_COLUMNS = (*VERSION_ORDER, *CASE_KEY, "case_bucket")
# Number of hash buckets for claims and cases. Each micro-batch reads only the affected buckets.
_NUM_BUCKETS = 4096


class CurrentClaims(StreamJob):
    """Maintains ``current_claims``: the latest version of each non-voided claim.

    Each micro-batch upserts only the claims it contains. Messages without a claim ID are written
    to ``quarantined_stream_messages`` exactly once.
    """

    name = "current_claims"

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the streaming query on a feed of claim messages."""

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            run_in_parallel(
                batch_df.sparkSession,
                lambda: self._winners().upsert(winning_messages(batch_df)),
                lambda: quarantine_unkeyed_messages(batch_df, self._quarantine()),
            )

        return self._start(feed, write_batch)

    def read(self) -> DataFrame:
        return submissions(self._winners().read()).select(
            "msg_id", "sent_at", *CLAIMS_RAW.names
        )

    def read_quarantine(self) -> DataFrame:
        """Return the messages quarantined for having no claim ID."""
        return self._quarantine().read()

    def _winners(self) -> KeyedTable:
        return KeyedTable(self.table, [CLAIM], VERSION_ORDER)

    def _quarantine(self) -> Table:
        return self.warehouse["quarantined_stream_messages"]


class OverlapFlags(StreamJob):
    """Maintains ``overlap_flags``: the overlap rule's result for each active claim.

    Changing a claim can affect the flags of other claims in both its old and its new case. Each
    micro-batch re-evaluates those cases and upserts the changed rows. Flags are bucketed by case
    key; ``overlap_cases`` is a claim-to-case lookup table bucketed by claim ID.
    """

    name = "overlap_flags"

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the streaming query on a feed of claim messages."""
        messages = derive_features(feed).select(*_OVERLAP_MESSAGE_COLUMNS)
        return self._start(messages, self._revise)

    def read(self) -> DataFrame:
        return submissions(self._flags().read()).select(CLAIM, "verdict.*")

    def _flags(self) -> KeyedTable:
        return KeyedTable(
            self.table, ["case_bucket", CLAIM], ["revision"], bucket="case_bucket"
        )

    def _cases(self) -> KeyedTable:
        table = self.warehouse["overlap_cases"]
        return KeyedTable(
            table, ["claim_bucket", CLAIM], VERSION_ORDER, bucket="claim_bucket"
        )

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute and upsert the flags of the cases affected by a micro-batch.

        The case lookup table is written last, so a replayed batch detects the same changes.
        """
        changed, metrics = snapshot_with_metrics(
            self._changes(batch_df),
            joined=collect_set("case_bucket"),
            left=collect_set("old.case_bucket"),
        )
        active = submissions(changed).select(*_OVERLAP_MESSAGE_COLUMNS, "case_bucket")
        active = active.withColumn("verdict", lit(None))
        if self.table.current() is not None:
            stored = _read_buckets(
                self._flags(), [*metrics["joined"], *metrics["left"]]
            )
            active = _get_affected_claims(submissions(stored), changed).unionByName(
                active
            )

        verdict = struct(
            col("previous")[CLAIM].alias("prev_clm_id"),
            overlaps_previous().alias("rule_dup"),
        )
        updates = with_previous_claim(active, CLAIM).filter(
            ~verdict.eqNullSafe(col("verdict"))
        )
        needs_tombstone = col("is_void") | (
            col("case_bucket") != col("old.case_bucket")
        )
        tombstones = changed.filter(col("old").isNotNull() & needs_tombstone)
        updates = updates.withColumn("verdict", verdict).drop("previous")
        upserts = updates.unionByName(
            tombstones.select(CLAIM, "old.case_bucket", lit(True).alias("is_void")),
            allowMissingColumns=True,
        )
        self._flags().upsert(upserts.withColumn("revision", lit(batch_id).cast("long")))
        self._cases().upsert(
            changed.select("claim_bucket", CLAIM, *_CASE_LOOKUP_COLUMNS)
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return new claims and newer versions, with any stored version in the ``old`` column."""
        buckets = {
            "claim_bucket": _hash_bucket(CLAIM),
            "case_bucket": _hash_bucket(*CASE_KEY),
        }
        incoming = winning_messages(batch_df).withColumns(buckets)
        old = struct(*_CASE_LOOKUP_COLUMNS)
        if self._cases().table.current() is None:
            return incoming.withColumn("old", when(lit(False), old))
        incoming, metrics = snapshot_with_metrics(
            incoming, buckets=collect_set("claim_bucket")
        )
        stored = _read_buckets(self._cases(), metrics["buckets"]).select(
            CLAIM, old.alias("old")
        )
        old_version = struct(*(col("old")[name].alias(name) for name in VERSION_ORDER))
        is_newer = col("old").isNull() | (struct(*VERSION_ORDER) > old_version)
        return incoming.join(stored, CLAIM, "left").filter(is_newer)


def _hash_bucket(*columns: str) -> Column:
    return pmod(F.hash(*columns), lit(_NUM_BUCKETS))


def _read_buckets(table: KeyedTable, buckets: list[int]) -> DataFrame:
    in_list = ", ".join(map(str, {-1, *buckets}))
    return table.read().filter(f"{table.bucket} IN ({in_list})")


def _get_affected_claims(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the unchanged claims, with their verdicts, in any changed claim's old or new case."""
    old_cases = changed.dropna(subset="old").select(
        *(f"old.{name}" for name in CASE_KEY)
    )
    affected_cases = submissions(changed).select(*CASE_KEY).union(old_cases).distinct()
    affected_claims = attach(
        stored, affected_cases, CASE_KEY, "left_semi", null_safe=True
    )
    return affected_claims.join(changed.select(CLAIM), CLAIM, "left_anti").drop(
        "revision"
    )
