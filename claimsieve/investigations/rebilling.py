"""Analysis of claim revisions, to detect providers that rebill for higher payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from claimsieve.functions.money import money_sum
from claimsieve.operators.ordered import lead_row, scan
from claimsieve.schemas import CLAIM, PAYMENT, PROCEDURE, PROVIDER, VERSION_ORDER
from claimsieve.screening.features import drop_null_claim_ids


def summarise_revisions(feed: DataFrame) -> DataFrame:
    """Count each provider's ``submissions`` and classify them by the claim's next version.

    A submission is ``voided``, ``replaced`` or never revised. Among replacements, ``recoded``
    counts procedure changes, ``raised`` counts payment increases, and ``net_change`` sums the
    payment differences.
    """
    columns = [CLAIM, *VERSION_ORDER, "is_void", PROVIDER, PROCEDURE, PAYMENT]
    messages = drop_null_claim_ids(feed).select(*columns).distinct()
    versions = scan(
        messages,
        [CLAIM],
        VERSION_ORDER,
        following=lead_row("is_void", PROCEDURE, PAYMENT),
    )
    next_version = col("following")
    is_replaced = ~next_version["is_void"]
    payment_change = when(is_replaced, next_version[PAYMENT] - col(PAYMENT))
    is_recoded = is_replaced & ~next_version[PROCEDURE].eqNullSafe(col(PROCEDURE))
    submissions = versions.filter(~col("is_void")).dropna(subset=PROVIDER)
    return submissions.groupBy(PROVIDER).agg(
        count("*").alias("submissions"),
        count_if(next_version["is_void"]).alias("voided"),
        count_if(is_replaced).alias("replaced"),
        count_if(is_recoded).alias("recoded"),
        count_if(payment_change > 0).alias("raised"),
        money_sum(payment_change).alias("net_change"),
    )
