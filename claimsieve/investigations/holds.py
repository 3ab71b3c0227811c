"""Payment holds based on a provider's review history as of claim submission time."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from claimsieve.functions.scaling import or_zero
from claimsieve.operators.ordered import lag_row, scan, sum_preceding, top_n_per_group
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, MONEY_TOTAL, PAYMENT, PROVIDER, VERSION_ORDER
from claimsieve.screening.features import drop_null_claim_ids

_TOTAL_COLUMNS = ("labelled", "confirmed", "confirmed_paid")


def decide_holds(
    claims: DataFrame,
    feed: DataFrame,
    reviews: DataFrame,
    min_confirmed: int = 3,
    min_fraud_rate: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return each submission with its provider's point-in-time verdict totals and ``is_held``.

    Verdicts are converted to deltas and unioned with the submissions, so a single running sum per
    provider gives the totals just before every submission.
    """
    non_void = drop_null_claim_ids(feed).filter(~col("is_void"))
    submissions = non_void.select("msg_id", CLAIM, PROVIDER, "sent_at", PAYMENT)
    first_sent = top_n_per_group(submissions, [CLAIM], VERSION_ORDER, 1, "place")
    billed = claims.select(CLAIM, PROVIDER, PAYMENT)
    billed = billed.unionByName(
        first_sent.join(billed, CLAIM, "left_anti").select(billed.columns)
    )

    events = _compute_verdict_deltas(
        reviews, billed.dropna(subset=PROVIDER)
    ).unionByName(
        submissions.select(
            "msg_id", CLAIM, PROVIDER, col("sent_at").alias("time")
        ).distinct(),
        allowMissingColumns=True,
    )
    # Submissions sort first on timestamp ties, so a verdict affects only later submissions.
    order = ["time", asc_nulls_last("msg_id")]
    totals = scan(
        events,
        [PROVIDER],
        order,
        **{c: sum_preceding(f"{c}_change") for c in _TOTAL_COLUMNS},
    )
    labelled, confirmed, confirmed_paid = map(col, _TOTAL_COLUMNS)
    meets_fraud_rate = (
        confirmed * min_fraud_rate.denominator >= labelled * min_fraud_rate.numerator
    )
    return totals.dropna(subset="msg_id").select(
        *("msg_id", CLAIM, PROVIDER, col("time").alias("sent_at"), labelled, confirmed),
        confirmed_paid.cast(MONEY_TOTAL).alias("confirmed_paid"),
        ((confirmed >= min_confirmed) & meets_fraud_rate).alias("is_held"),
    )


def _compute_verdict_deltas(reviews: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the signed change that each decided review makes to its provider's totals."""
    decided = reviews.select(CLAIM, "reviewed_at", "review_id", "is_fraud").dropna()
    verdicts = scan(
        decided, [CLAIM], ["reviewed_at", "review_id"], before=lag_row("is_fraud")
    )
    fraud_delta = col("is_fraud").cast("int") - or_zero(
        col("before.is_fraud").cast("int")
    )
    reviewed_claims = claims.join(decided.select(CLAIM).distinct(), CLAIM, "left_semi")
    return attach(verdicts, reviewed_claims, [CLAIM], "inner").select(
        PROVIDER,
        col("reviewed_at").alias("time"),
        col("before").isNull().cast("int").alias("labelled_change"),
        fraud_delta.alias("confirmed_change"),
        (fraud_delta * col(PAYMENT))
        .cast("decimal(18,2)")
        .alias("confirmed_paid_change"),
    )
