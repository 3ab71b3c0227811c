"""Reconcile a published screening's row counts and payment totals against the raw table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from claimsieve.errors import DataQualityError
from claimsieve.functions.money import total_paid
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIM, PAYMENT, PROVIDER
from claimsieve.screening.rules import is_flagged
from claimsieve.sources.warehouse import Warehouse

OUTCOMES = ("no_id", "repeated_id", "priority", "flagged", "clear")
_CLAIM_TABLES = ("claims_clean", "rule_flags", "claims_scored")


def reconcile(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return stored row counts and payments per outcome; raise if totals differ from ``raw``."""
    require_same_claims(warehouse)
    claims = warehouse["claims_clean"].read()
    outcome_col = when(col("is_priority"), "priority").when(is_flagged(), "flagged")
    subsets = [
        (raw.filter(col(CLAIM).isNull()), lit("no_id")),
        (warehouse["quarantined_claims"].read(), lit("repeated_id")),
        (
            claims.join(warehouse["claims_scored"].read(), CLAIM),
            outcome_col.otherwise("clear"),
        ),
        (raw, lit("raw")),
    ]
    labelled_dfs = (
        df.select(label.alias("outcome"), PROVIDER, PAYMENT) for df, label in subsets
    )
    totals_df = (
        reduce(DataFrame.union, labelled_dfs).groupBy("outcome").agg(*_control_totals())
    )
    totals = dict.fromkeys([*OUTCOMES, "raw"], (0, 0, 0))
    totals |= {row[0]: tuple(row[1:]) for row in totals_df.collect()}

    expected = totals.pop("raw")
    actual = tuple(map(sum, zip(*totals.values())))
    if actual != expected:
        raise DataQualityError(
            f"The stages account for {actual}, the raw table has {expected}"
        )
    n_with_provider = sum(totals[name][0] - totals[name][1] for name in OUTCOMES[2:])
    n_profiled = _count_profiled_claims(warehouse["provider_risk"].read(), claims)
    if n_profiled != n_with_provider:
        raise DataQualityError(
            f"provider_risk counts {n_profiled} claims, not {n_with_provider}"
        )
    return create_literal_df(
        warehouse.spark,
        [(outcome, *totals[outcome]) for outcome in OUTCOMES],
        "outcome string, n_rows bigint, n_without_provider bigint, total_paid decimal(28,2)",
    )


def require_same_claims(warehouse: Warehouse) -> None:
    """Raise unless each claim id appears exactly once in every claim-level stage table."""
    ids = (
        warehouse[name].read().select(CLAIM, lit(index).alias("table_no"))
        for index, name in enumerate(_CLAIM_TABLES)
    )
    occurs_once = [
        count_if(col("table_no") == i) == 1 for i in range(len(_CLAIM_TABLES))
    ]
    checked = (
        reduce(DataFrame.union, ids)
        .groupBy(CLAIM)
        .agg(least(*occurs_once).alias("agree"))
    )
    n_invalid = checked.filter(~col("agree")).count()
    if n_invalid:
        raise DataQualityError(
            f"{n_invalid} claim ids differ between {', '.join(_CLAIM_TABLES)}"
        )


def _count_profiled_claims(providers: DataFrame, claims: DataFrame) -> int:
    """Sum ``claims_cnt``, recounting from ``claims`` for providers whose count overflowed it."""
    is_overflow = col("claims_cnt").isNull()
    total, n_overflow = providers.agg(
        F.sum("claims_cnt"), count_if(is_overflow)
    ).first()
    if not n_overflow:
        return total or 0
    return (total or 0) + attach(
        claims, providers.filter(is_overflow), [PROVIDER], "semi"
    ).count()


def _control_totals() -> list[Column]:
    return [count("*"), count_if(col(PROVIDER).isNull()), total_paid()]
