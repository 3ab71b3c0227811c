"""Join the stream of review verdicts to the stream of claim submissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from claimsieve.functions.dates import epoch_day, hours_between
from claimsieve.schemas import CLAIM, PROVIDER
from claimsieve.streaming.feeds import submissions
from claimsieve.streaming.sinks import StreamJob, append_once


class ReviewMatches(StreamJob):
    """Appends reviews made within a time window after a claim's submission to ``review_matches``.

    Either side may arrive first and arbitrarily late, so the columns needed for the join are
    deduplicated and stored. Each batch reads only the date range it can match, and Spark's skew
    join optimization handles claims with very many messages or reviews.
    """

    name = "review_matches"

    def start(
        self, feed_df: DataFrame, reviews_df: DataFrame, within_days: int = 30
    ) -> StreamingQuery:
        """Start joining the claim message and review streams."""
        submissions_df = (
            submissions(feed_df)
            .dropna(subset=CLAIM)
            .select("msg_id", CLAIM, PROVIDER, "sent_at")
        )
        verdicts_df = reviews_df.select("review_id", CLAIM, "reviewed_at", "is_fraud")
        events_df = submissions_df.unionByName(verdicts_df, allowMissingColumns=True)
        events_df = events_df.withColumn(
            "day", epoch_day(coalesce("sent_at", "reviewed_at"))
        )
        submission_journal = self._journal("messages", "msg_id")
        review_journal = self._journal("reviews", "review_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_submissions_df = batch_df.dropna(subset="msg_id").select(
                *submissions_df.columns, "day"
            )
            batch_reviews_df = batch_df.dropna(subset="review_id").select(
                *verdicts_df.columns, "day"
            )
            new_submissions_df = submission_journal.record(
                batch_submissions_df, batch_id
            )
            new_reviews_df = review_journal.record(batch_reviews_df, batch_id)
            later_reviews_df = review_journal.around(new_submissions_df, 0, within_days)
            prior_submissions_df = submission_journal.around(
                new_reviews_df, within_days, 0
            )
            matches_df = _join_reviews_to_submissions(
                new_submissions_df, later_reviews_df
            ).union(
                _join_reviews_to_submissions(
                    prior_submissions_df.filter(col("batch_id") < batch_id),
                    new_reviews_df,
                )
            )
            is_within_window = col("hours_to_review").between(0, 24 * within_days)
            append_once(self.table, matches_df.filter(is_within_window), batch_id)

        return self._start(events_df, process_batch)


def _join_reviews_to_submissions(
    submissions_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    hours_to_review = hours_between("sent_at", "reviewed_at").alias("hours_to_review")
    joined_df = submissions_df.join(reviews_df, CLAIM)
    return joined_df.select(
        "msg_id", "review_id", CLAIM, PROVIDER, "is_fraud", hours_to_review
    )
