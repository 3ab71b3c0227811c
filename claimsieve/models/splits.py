"""Time-based train/test split, so a model is tested on later claims than it was trained on."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from claimsieve.schemas import FROM_DATE

FIRST_TEST_DAY = date(2024, 1, 1)


def time_split(first_test_day: date = FIRST_TEST_DAY) -> Column:
    """Return ``test`` for service dates from ``first_test_day`` on; ``train`` if earlier or null."""
    return when(col(FROM_DATE) >= first_test_day, "test").otherwise("train")
