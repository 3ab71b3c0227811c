"""Screening results by beneficiary, geography and patient group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    grouping,
    lag,
    lit,
    try_divide,
    when,
)

from claimsieve.functions.bands import age_band
from claimsieve.functions.money import money_sum, total_paid
from claimsieve.functions.rows import explode_cases
from claimsieve.operators.skew import join_null_safe
from claimsieve.schemas import (
    CHRONIC_CONDITIONS,
    COUNTY,
    FROM_DATE,
    PATIENT,
    PROVIDER,
    SCORE,
    STATE,
)
from claimsieve.screening.rules import is_flagged

# Grouping columns used by ``rates_by_patient_group``.
PATIENT_ATTRIBUTES = ("sex", "race", "age", *CHRONIC_CONDITIONS)
_COUNT_COLUMNS = ("claims", "flagged", "priority")


def profile_beneficiaries(claims: DataFrame) -> DataFrame:
    """Aggregate claims, flags, payments and distinct billing providers per beneficiary."""
    claims = claims.dropna(subset=PATIENT)
    profiles = claims.groupBy(PATIENT).agg(
        *_claim_totals(),
        F.max(SCORE).alias("max_score"),
        count_distinct(PROVIDER).alias("providers"),
    )
    peaks = peak_provider_counts(claims, 30).withColumnRenamed(
        "peak", "peak_providers_30d"
    )
    return profiles.join(peaks, PATIENT, "left").fillna(0, ["peak_providers_30d"])


def peak_provider_counts(claims: DataFrame, window_days: int) -> DataFrame:
    """Return each beneficiary's ``peak`` distinct provider count over a rolling window.

    A provider stays active for ``window_days`` days from each visit. Count deltas are aggregated
    by day before the running sum, so each window partition has at most one row per calendar day.
    """
    visits = claims.select(PATIENT, PROVIDER, FROM_DATE).dropna().distinct()
    prev_date = lag(FROM_DATE).over(
        Window.partitionBy(PATIENT, PROVIDER).orderBy(FROM_DATE)
    )
    intervals = visits.withColumn(
        "start", greatest(FROM_DATE, date_add(prev_date, window_days))
    )
    deltas = explode_cases(
        [
            {"day": col("start"), "step": 1},
            {"day": date_add(FROM_DATE, window_days), "step": -1},
        ]
    )
    daily = (
        intervals.select(PATIENT, deltas)
        .groupBy(PATIENT, "day")
        .agg(F.sum("step").alias("step"))
    )
    active_count = F.sum("step").over(Window.partitionBy(PATIENT).orderBy("day"))
    return (
        daily.withColumn("level", active_count)
        .groupBy(PATIENT)
        .agg(F.max("level").alias("peak"))
    )


def roll_up_geography(claims: DataFrame) -> DataFrame:
    """Roll up claims, distinct patients and providers, payments and flags by geography.

    Returns county, state and overall totals. Claims are pre-aggregated to patients and providers
    per county before the rollup replicates rows for each level.
    """
    geo_level = lit(["county", "state", "all"])[grouping(STATE) + grouping(COUNTY)]
    patient_totals = claims.groupBy(STATE, COUNTY, PATIENT).agg(*_claim_totals())
    totals = patient_totals.rollup(STATE, COUNTY).agg(
        geo_level.alias("geo_level"),
        count_distinct(PATIENT).alias("beneficiaries"),
        money_sum("total_paid").alias("total_paid"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    provider_rollup = (
        claims.select(STATE, COUNTY, PROVIDER).distinct().rollup(STATE, COUNTY)
    )
    provider_counts = provider_rollup.agg(
        geo_level.alias("geo_level"), count_distinct(PROVIDER).alias("providers")
    )
    join_keys = ["geo_level", STATE, COUNTY]
    return join_null_safe(totals, provider_counts, join_keys, "inner").select(
        *join_keys,
        "claims",
        "beneficiaries",
        "providers",
        "total_paid",
        "flagged",
        "priority",
    )


def rates_by_patient_group(claims: DataFrame) -> DataFrame:
    """Compute flag and priority rates by sex, race, age band and each chronic condition."""
    group_exprs = {"sex": col("sex"), "race": col("race"), "age": age_band()}
    for condition in CHRONIC_CONDITIONS:
        group_exprs[condition] = when(col(condition) == 1, "present").otherwise(
            "absent"
        )
    totals = (
        claims.groupBy(*(expr.alias(name) for name, expr in group_exprs.items()))
        .agg(*_claim_totals())
        .unpivot(list(_COUNT_COLUMNS), list(group_exprs), "attribute", "group_value")
        .groupBy("attribute", "group_value")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    # Each attribute partition has only a few rows, and their counts sum to the overall totals.
    attribute_window = Window.partitionBy("attribute")
    overall_rate = F.sum("priority").over(attribute_window) / F.sum("claims").over(
        attribute_window
    )
    priority_rate = col("priority") / col("claims")
    return totals.select(
        "attribute",
        "group_value",
        "claims",
        (col("flagged") / col("claims")).alias("flag_rate"),
        priority_rate.alias("priority_rate"),
        try_divide(priority_rate, overall_rate).alias("priority_ratio"),
    )


def _claim_totals() -> list[Column]:
    return [
        count("*").alias("claims"),
        count_if(is_flagged()).alias("flagged"),
        count_if("is_priority").alias("priority"),
        total_paid().alias("total_paid"),
    ]
