"""Approximate distinct counts from HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from claimsieve.functions.dates import month_start
from claimsieve.schemas import DIAGNOSIS, FROM_DATE, PATIENT, PROCEDURE, PROVIDER, STATE
from claimsieve.sketches.months import MONTH

# A sketch with 2**14 registers uses at most 16 kB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_counts(claims: DataFrame) -> DataFrame:
    """Count claims exactly and estimate distinct procedures, diagnoses and patients per provider."""
    columns_by_alias = {
        "n_procedures": PROCEDURE,
        "n_diagnoses": DIAGNOSIS,
        "n_patients": PATIENT,
    }
    estimates = (
        hll_sketch_estimate(_hll_sketch(c)).alias(name)
        for name, c in columns_by_alias.items()
    )
    by_provider = claims.dropna(subset=PROVIDER).groupBy(PROVIDER)
    return by_provider.agg(count("*").alias("claims_cnt"), *estimates)


def summarise_patients(claims: DataFrame) -> DataFrame:
    """Compute a claim count and a patient sketch per state and service month."""
    valid_claims = claims.dropna(subset=[PATIENT, FROM_DATE])
    return valid_claims.groupBy(STATE, month_start(FROM_DATE).alias(MONTH)).agg(
        count("*").alias("claims"), _hll_sketch(PATIENT).alias("sketch")
    )


def roll_up_patients(summaries: DataFrame) -> DataFrame:
    """Roll up claim and distinct patient counts by state and year, by state, by year and overall."""
    level = lit(["state_year", "state", "year", "all"])[grouping_id()]
    summaries_with_year = summaries.withColumn("claim_year", year(MONTH))
    totals = summaries_with_year.cube(STATE, "claim_year").agg(
        level.alias("rollup_level"),
        F.sum("claims").alias("claims"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    )
    return totals.select("rollup_level", STATE, "claim_year", "claims", "patients")


def _hll_sketch(text_column: str) -> Column:
    # HLL sketches ignore empty strings. Add a prefix so they are counted; nulls stay null.
    return hll_sketch_agg(concat(lit(":"), text_column), _HLL_LG_CONFIG_K)
