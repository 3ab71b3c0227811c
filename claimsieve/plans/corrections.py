"""Merge submissions, corrections and voids into the raw table, and track the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from claimsieve.operators.ordered import (
    latest_per_key,
    lead_row,
    lag_row,
    scan,
    sum_preceding,
)
from claimsieve.operators.parallel import run_in_parallel
from claimsieve.operators.scratch import materialise_if_needed, scratch_scope
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, PAYMENT, SCORE, VERSION_ORDER
from claimsieve.screening.features import drop_null_claim_ids
from claimsieve.sources.keyed import KeyedTable
from claimsieve.sources.versioned import Table
from claimsieve.sources.warehouse import Warehouse

# The raw table is compacted once its pending corrections exceed this fraction of its rows.
_MAX_PENDING_SHARE = 0.25


def winning_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each claim, which may be a void."""
    return latest_per_key(drop_null_claim_ids(feed_df), [CLAIM], VERSION_ORDER)


def quarantine_unkeyed_messages(feed_df: DataFrame, quarantine: Table) -> None:
    """Append messages with a null claim id to the quarantine table, skipping duplicates."""
    unkeyed_df = feed_df.filter(col(CLAIM).isNull()).distinct()
    if quarantine.current():
        unkeyed_df = unkeyed_df.join(quarantine.read(), "msg_id", "left_anti")
    quarantine.append(unkeyed_df)


def merge_feed(feed_df: DataFrame, warehouse: Warehouse) -> None:
    """Apply the feed's inserts, updates and deletes to the ``claims_raw`` table.

    Only messages newer than the stored ones are written, so the merge is idempotent and feeds may
    arrive in any order. Messages without a claim id are written to ``quarantined_messages``.
    """
    raw_table = warehouse.raw
    with scratch_scope(warehouse.spark):
        run_in_parallel(
            warehouse.spark,
            lambda: _upsert_newer_messages(
                winning_messages(feed_df), raw_table.messages()
            ),
            lambda: quarantine_unkeyed_messages(
                feed_df, warehouse["quarantined_messages"]
            ),
        )
        if (
            sum(raw_table.pending().values())
            > _MAX_PENDING_SHARE * raw_table.published().n_rows
        ):
            raw_table.fold()


def _upsert_newer_messages(updates_df: DataFrame, target: KeyedTable) -> None:
    if target.table.current() is not None:
        version = struct(*VERSION_ORDER)
        existing_df = target.table.read().select(
            col(CLAIM).alias("known"), version.alias("version")
        )
        is_outdated = (col(CLAIM) == col("known")) & (version <= col("version"))
        updates_df = updates_df.join(existing_df, is_outdated, "left_anti")
        # This check reads only ids and versions, so full rows are not shuffled if nothing is new.
        if updates_df.isEmpty():
            return
    target.upsert(updates_df)


def build_version_history(feed_df: DataFrame) -> DataFrame:
    """Return one row per claim message with its version number, validity period and payment change."""
    is_void = col("is_void")
    payment = when(~is_void, col(PAYMENT)).alias("payment")
    messages_df = (
        drop_null_claim_ids(feed_df)
        .select(CLAIM, *VERSION_ORDER, is_void, payment)
        .distinct()
    )
    versions_df = scan(
        messages_df,
        [CLAIM],
        VERSION_ORDER,
        n_earlier=sum_preceding(lit(1)),
        previous=lag_row("payment"),
        following=lead_row("sent_at"),
    )
    return versions_df.select(
        "msg_id",
        CLAIM,
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        col("sent_at").alias("valid_from"),
        col("following.sent_at").alias("valid_to"),
        is_void,
        (col("following").isNull() & ~is_void).alias("is_current"),
        "payment",
        (col("payment") - col("previous.payment")).alias("payment_change"),
    )


def diff_priority_queues(
    before_df: DataFrame, after_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Return claims that entered, left or stayed in the priority queue between two screening runs."""

    def select_queued_claims(claims_df: DataFrame, label: str) -> DataFrame:
        score = col(SCORE).alias(f"score_{label}")
        priority = col("is_priority").alias(label)
        return attach(
            claims_df.select(CLAIM, score, priority),
            queued_ids_df,
            [CLAIM],
            "left_semi",
        )

    queue_dfs = [
        claims_df.filter("is_priority").select(CLAIM)
        for claims_df in (before_df, after_df)
    ]
    queued_ids_df = materialise_if_needed(DataFrame.union(*queue_dfs).distinct())
    feed_ids_df = feed_df.select(CLAIM, lit(True).alias("in_feed")).distinct()
    queue_change = (
        when(col("before") & col("after"), "stayed")
        .when(col("after"), "entered")
        .otherwise("left")
    )
    return (
        select_queued_claims(before_df, "before")
        .join(select_queued_claims(after_df, "after"), CLAIM, "full")
        .join(feed_ids_df, CLAIM, "left")
        .select(
            CLAIM,
            queue_change.alias("queue_change"),
            "score_before",
            "score_after",
            "in_feed",
        )
        .fillna(False, ["in_feed"])
    )
