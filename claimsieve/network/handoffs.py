"""Find patient handoffs between providers that may indicate referral kickbacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from claimsieve.functions.money import total_paid
from claimsieve.operators.ordered import lag_row, scan
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, FROM_DATE, PATIENT, PROVIDER


def find_handoffs(
    claims: DataFrame, within_days: int = 7, min_patients: int = 3
) -> DataFrame:
    """Return directed provider pairs with handoffs of at least ``min_patients`` distinct patients.

    A handoff occurs when a patient's next claim is billed by a different provider within
    ``within_days``. ``total_paid`` is the amount paid to the receiver for these claims, and
    ``handoff_share`` is the receiver's share of all the sender's handoffs. Each claim is compared
    only with the one immediately before it.
    """
    visits = claims.dropna(subset=[PATIENT, PROVIDER, FROM_DATE])
    lagged = scan(
        visits, [PATIENT], [FROM_DATE, CLAIM], previous=lag_row(PROVIDER, FROM_DATE)
    )
    sender = col("previous")[PROVIDER]
    receiver = col(PROVIDER)
    in_window = datediff(FROM_DATE, col("previous")[FROM_DATE]) <= within_days
    flows = snapshot(
        lagged.filter(in_window & (sender != receiver))
        .groupBy(sender.alias("from_provider"), receiver.alias("to_provider"))
        .agg(
            count("*").alias("handoffs"),
            count_distinct(PATIENT).alias("patients"),
            total_paid().alias("total_paid"),
        )
    )
    outflows = flows.groupBy("from_provider").agg(F.sum("handoffs").alias("outflow"))
    frequent = attach(
        flows.filter(col("patients") >= min_patients), outflows, ["from_provider"]
    )
    share = col("handoffs") / col("outflow")
    return frequent.select(*flows.columns, share.alias("handoff_share"))
