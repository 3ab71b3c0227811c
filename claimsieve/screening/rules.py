"""The five fraud rules. A null rule condition is treated as false, so flags are never null.

``scope`` lists partition columns, such as the service year. The rules are evaluated independently
within each partition.
"""

import re
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when

from claimsieve.functions.scaling import or_zero
from claimsieve.operators.ordered import lag_row, scan
from claimsieve.operators.percentiles import rank_values, percentiles_from_ranks
from claimsieve.operators.scratch import materialise_if_needed
from claimsieve.operators.skew import attach
from claimsieve.schemas import (
    CLAIM,
    DIAGNOSIS,
    FROM_DATE,
    PATIENT,
    PAYMENT,
    PROCEDURE,
    RULES,
    THRU_DATE,
)
from claimsieve.settings import DEFAULTS, Settings

QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
# Partition key for overlap detection: a case is one patient's claims for one diagnosis.
CASE_KEY = (PATIENT, DIAGNOSIS)
SINGLE_CLAIM_INPUTS = (
    PROCEDURE,
    PAYMENT,
    "coverage_mos",
    "chronic_ckd",
    "pt_liability",
)
RULE_INPUTS = (*CASE_KEY, FROM_DATE, THRU_DATE, *SINGLE_CLAIM_INPUTS)


def with_previous_claim(
    claims: DataFrame, *columns: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct: the through date and ``columns`` of the case's previous claim."""
    order_by = [asc_nulls_last(FROM_DATE), asc_nulls_last(THRU_DATE), CLAIM]
    return scan(
        claims, [*scope, *CASE_KEY], order_by, previous=lag_row(THRU_DATE, *columns)
    )


def overlaps_previous() -> Column:
    """Check whether the claim overlaps the previous one. Requires ``with_previous_claim``."""
    return _null_to_false(col(FROM_DATE) <= col("previous")[THRU_DATE])


def lacks_coverage() -> Column:
    """Check whether the patient has no months of coverage, treating null as zero."""
    return or_zero("coverage_mos") <= 0


def is_dialysis_mismatch(settings: Settings = DEFAULTS) -> Column:
    """Check whether dialysis is billed for a patient with no recorded kidney disease."""
    code = col(PROCEDURE)
    has_prefix = code.rlike(rf"(?i)\A{re.escape(settings.dialysis_prefix)}")
    is_dialysis = has_prefix | code.isin(*settings.dialysis_codes)
    return _null_to_false(is_dialysis & ~col("chronic_ckd").eqNullSafe(1))


def is_upcoded() -> Column:
    """Check whether the payment exceeds its procedure's fence. Requires ``with_fence``."""
    return _null_to_false(col(PAYMENT) > col("fence"))


def has_abnormal_liability(settings: Settings = DEFAULTS) -> Column:
    """Check whether the liability-to-payment ratio is outside the band, avoiding division."""
    payment = col(PAYMENT)
    liability = when(payment < 0, -col("pt_liability")).otherwise(col("pt_liability"))
    lower_bound, upper_bound = (
        F.abs(payment) * lit(ratio) for ratio in settings.liability_band
    )
    return _null_to_false(
        (payment != 0) & ~or_zero(liability).between(lower_bound, upper_bound)
    )


def upcoding_fence(settings: Settings = DEFAULTS) -> Column:
    """Return the upper Tukey fence from the ``q1`` and ``q3`` columns; null if the IQR is zero."""
    q1, q3 = col("q1"), col("q3")
    return when(q3 > q1, q3 + (q3 - q1) * lit(settings.fence_multiplier))


def compute_procedure_fences(
    claims: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and the exact ``q1``, ``q3`` and ``fence`` per procedure with a payment.

    A procedure's amounts have low cardinality, so they are aggregated to counts before ranking.
    """
    group_keys = [*scope, PROCEDURE]
    ranked_amounts = rank_values(claims.dropna(subset=PROCEDURE), group_keys, PAYMENT)
    quartiles = percentiles_from_ranks(ranked_amounts, group_keys, PAYMENT, QUARTILES)
    return quartiles.withColumn("fence", upcoding_fence(settings))


def with_fence(
    claims: DataFrame, fences: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each claim to its procedure's ``fence``."""
    join_keys = [*scope, PROCEDURE]
    return attach(claims, fences.select(*join_keys, "fence"), join_keys)


def single_claim_rules(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the four row-level rules, keyed by flag name. Requires the ``fence`` column."""
    return {
        "rule_cov": lacks_coverage(),
        "rule_mismatch": is_dialysis_mismatch(settings),
        "rule_upcode": is_upcoded(),
        "rule_liability": has_abnormal_liability(settings),
    }


def with_rules(claims: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add one flag column per rule, plus ``rule_count``."""
    rule_count = sum(col(name).cast("int") for name in rules)
    return claims.withColumns(dict(rules)).withColumn("rule_count", rule_count)


def flag_claims(
    claims: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the five rule flags and ``rule_count``. Requires the ``RULE_INPUTS`` columns."""
    claims = materialise_if_needed(claims)
    fences = compute_procedure_fences(claims, settings, scope)
    enriched_claims = with_fence(
        with_previous_claim(claims, scope=scope), fences, scope
    )
    rules = {"rule_dup": overlaps_previous(), **single_claim_rules(settings)}
    return with_rules(enriched_claims, rules).drop("previous", "fence")


def with_flags(claims: DataFrame, flags: DataFrame) -> DataFrame:
    """Left join a stored flags table to the claims.

    Unmatched claims default to unflagged, so only the few flagged rows need to be joined.
    """
    defaults = {name: False for name in RULES if name in flags.columns} | {
        "rule_count": 0
    }
    return claims.join(flags.filter(is_flagged()), CLAIM, "left").fillna(defaults)


def is_flagged() -> Column:
    """Check whether the claim triggered at least one rule."""
    return col("rule_count") > 0


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
