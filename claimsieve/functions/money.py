"""Exact aggregation and conversion of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from claimsieve.schemas import MONEY, MONEY_TOTAL, PAYMENT


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def total_paid(condition: Column | None = None) -> Column:
    """Sum a group's claim payments, optionally filtered by ``condition``."""
    payment = col(PAYMENT)
    return money_sum(payment if condition is None else when(condition, payment))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)
