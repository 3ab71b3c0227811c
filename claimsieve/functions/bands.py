"""Bucket numeric claim features into coarse bands. A null feature yields a null band."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from claimsieve.schemas import PAYMENT


def age_band() -> Column:
    """Bucket the patient's age."""
    age = col("age")
    return (
        when(age < 65, "under_65")
        .when(age < 75, "65_74")
        .when(age < 85, "75_84")
        .when(age >= 85, "85_plus")
    )


def stay_band() -> Column:
    """Bucket the length of the service period."""
    days = col("los_days")
    return (
        when(days == 0, "day")
        .when(days <= 7, "week")
        .when(days <= 31, "month")
        .when(days <= 366, "year")
        .when(days > 366, "longer")
    )


def payment_band() -> Column:
    """Bucket the payment amount."""
    payment = col(PAYMENT)
    return (
        when(payment <= 0, "unpaid")
        .when(payment < 25, "under_25")
        .when(payment < 100, "under_100")
        .when(payment < 250, "under_250")
        .when(payment < 1000, "under_1000")
        .when(payment >= 1000, "1000_plus")
    )
