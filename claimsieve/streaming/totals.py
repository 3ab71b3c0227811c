"""Running totals by event time. Late messages count toward the period in which they were sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    sequence,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimsieve.functions.dates import epoch_day, hours_between
from claimsieve.functions.money import money_sum, total_paid
from claimsieve.schemas import PAYMENT, PROVIDER, STATE
from claimsieve.sources.keyed import KeyedTable
from claimsieve.streaming.feeds import submissions
from claimsieve.streaming.sinks import StreamJob


class StateTotals(StreamJob):
    """Maintains ``state_totals``: on-time and late submissions and payments per day and state.

    The table size is bounded by the number of days and states, so each batch overwrites it in full.
    """

    name = "state_totals"

    def start(self, feed_df: DataFrame, late_after_hours: int = 24) -> StreamingQuery:
        """Start aggregating claim messages. Those delayed beyond ``late_after_hours`` count as late."""
        messages_df = submissions(feed_df).select(
            "msg_id",
            to_date("sent_at").alias("sent_day"),
            STATE,
            PAYMENT,
            (hours_between("sent_at", "received_at") > late_after_hours).alias(
                "is_late"
            ),
        )
        return self._start(messages_df, self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.table.current()
        tag = f"batch:{batch_id}"
        is_late = col("is_late")
        if previous is not None and previous.tag == tag:
            return
        new_messages_df = self._journal("messages", "msg_id").record(batch_df, batch_id)
        counts = {"on_time": (~is_late).cast("long"), "late": is_late.cast("long")}
        amounts = {
            "on_time_paid": when(~is_late, col(PAYMENT)),
            "late_paid": when(is_late, col(PAYMENT)),
        }
        metrics_df = new_messages_df.withColumns(counts | amounts).select(
            "sent_day", STATE, *counts, *amounts
        )
        if previous is not None:
            metrics_df = metrics_df.unionByName(self.table.read())
        totals_df = metrics_df.groupBy("sent_day", STATE).agg(
            *(F.sum(name).alias(name) for name in counts),
            *(money_sum(name).alias(name) for name in amounts),
        )
        self.table.replace(totals_df, tag)


class ProviderVelocity(StreamJob):
    """Maintains ``provider_velocity``: high-volume windows per provider, sliding by one day."""

    name = "provider_velocity"

    def start(
        self, feed_df: DataFrame, window_days: int = 7, min_messages: int = 5
    ) -> StreamingQuery:
        """Start aggregating claim messages, keeping windows with at least ``min_messages``."""
        submissions_df = submissions(feed_df).dropna(subset=PROVIDER)
        messages_df = submissions_df.select(
            "msg_id", PROVIDER, epoch_day("sent_at").alias("day"), PAYMENT
        )
        journal = self._journal("messages", "msg_id")
        window_starts = explode(sequence(col("day") - (window_days - 1), "day"))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            in_range_df = journal.around(
                journal.record(batch_df, batch_id), window_days - 1, window_days - 1
            )
            windows_df = (
                in_range_df.withColumn("start", window_starts)
                .groupBy(PROVIDER, date_from_unix_date("start").alias("period_start"))
                .agg(
                    count("*").alias("messages"),
                    total_paid().alias("total_paid"),
                    F.max(PAYMENT).alias("max_paid"),
                    (F.max("batch_id") == batch_id).alias("has_grown"),
                )
            )
            high_volume_df = windows_df.filter(
                col("has_grown") & (col("messages") >= min_messages)
            )
            self._periods().upsert(high_volume_df.drop("has_grown"))

        return self._start(messages_df, process_batch)

    def read(self) -> DataFrame:
        return self._periods().read()

    def _periods(self) -> KeyedTable:
        # A window's message count only increases, so the row with the highest count is the latest.
        return KeyedTable(self.table, [PROVIDER, "period_start"], ["messages"])
