"""Claim cleaning: id uniqueness, date parsing, derived features and provider baselines."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, datediff, greatest, lit, when

from claimsieve.errors import DataQualityError
from claimsieve.functions.dates import is_invalid_date, parse_date, full_years_between
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.percentiles import compute_grouped_percentiles
from claimsieve.operators.skew import Groups, WideGroups, attach
from claimsieve.schemas import (
    CLAIM,
    CLAIMS_CLEAN,
    FROM_DATE,
    MONEY,
    PATIENT,
    PAYMENT,
    PROVIDER,
    THRU_DATE,
    conform,
)

# Raw date string columns, keyed by the name used in issue reports.
DATE_COLUMNS = {
    "birth": "bene_birth_dt",
    "death": "bene_death_dt",
    "from": FROM_DATE,
    "thru": THRU_DATE,
}
BASELINE_POINTS = {"provider_median": Decimal("0.5"), "provider_p95": Decimal("0.95")}
FEATURES = tuple(
    n for n in CLAIMS_CLEAN.names if n not in (*BASELINE_POINTS, "amt_to_p95_ratio")
)


def drop_null_claim_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null claim id."""
    return df.filter(col(CLAIM).isNotNull())


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return the claim ids that appear in more than one row."""
    return (
        drop_null_claim_ids(raw)
        .groupBy(CLAIM)
        .count()
        .filter("count > 1")
        .select(CLAIM)
    )


def filter_by_claim_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the unmodified raw rows whose claim id is in ``ids``, which must be distinct."""
    return attach(raw, ids, [CLAIM], "left_semi").select(*raw.columns)


def derive_features(raw: DataFrame) -> DataFrame:
    """Parse the service dates and add row-level features."""
    start, end = col(FROM_DATE), col(THRU_DATE)
    parsed = raw.withColumns(
        {
            FROM_DATE: parse_date(start),
            THRU_DATE: parse_date(end),
            "birth_date": parse_date(col("bene_birth_dt")),
            "death_date": parse_date(col("bene_death_dt")),
        }
    )
    liability = or_zero("line_bene_ptb_ddctbl_amt_1") + or_zero("line_coinsrnc_amt_1")
    return parsed.withColumns(
        {
            PATIENT: col("desynpuf_id"),
            "sex": col("bene_sex_ident_cd"),
            "race": col("bene_race_cd"),
            "chronic_ckd": col("sp_chrnkidn"),
            "age": full_years_between(col("birth_date"), start),
            "los_days": greatest(datediff(end, start), lit(0)),
            "coverage_mos": coalesce("plan_cvrg_mos_num", "bene_hi_cvrage_tot_mons"),
            "pt_liability": liability.try_cast(MONEY),
            "total_reimb": coalesce("medreimb_car", "medreimb_op", "medreimb_ip"),
        }
    )


def drop_invalid_claim_ids(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Drop rows with a null id, and all rows with a duplicate id since none is authoritative."""
    return attach(drop_null_claim_ids(df), duplicate_ids, [CLAIM], "left_anti")


def select_claim_features(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per claim with its id and the requested feature columns."""
    return drop_invalid_claim_ids(
        derive_features(raw).select(CLAIM, *columns), find_duplicate_ids(raw)
    )


def validate_raw_claims(raw: DataFrame, duplicate_ids: DataFrame) -> None:
    """Raise ``DataQualityError`` if any claim has a duplicate id or an invalid date string."""
    n_duplicates = duplicate_ids.count()
    count_exprs = (
        count_if(is_invalid_date(col(name))).alias(name)
        for name in DATE_COLUMNS.values()
    )
    invalid_date_counts = drop_null_claim_ids(raw).agg(*count_exprs).first().asDict()
    errors = [f"{n_duplicates} repeated claim ids"] if n_duplicates else []
    errors += [
        f"{n} unreadable dates in {name}"
        for name, n in invalid_date_counts.items()
        if n
    ]
    if errors:
        raise DataQualityError("Strict mode found " + ", ".join(errors))


def compute_provider_baselines(
    claims: DataFrame, *agg_exprs: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each provider's median and p95 payment, where available, and ``agg_exprs``."""
    percentiles = compute_grouped_percentiles(
        claims, [*scope, PROVIDER], PAYMENT, BASELINE_POINTS, *agg_exprs
    )
    double_casts = {name: col(name).cast("double") for name in BASELINE_POINTS}
    return (
        percentiles.filter(col(PROVIDER).isNotNull())
        .drop("n_values")
        .withColumns(double_casts)
    )


def with_provider_baselines(claims: DataFrame) -> DataFrame:
    """Add the payment percentiles of each claim's provider; a claim is part of its own baseline."""
    payments = Groups(claims.select(PROVIDER, PAYMENT), [PROVIDER])
    return WideGroups(claims, payments).attach(
        compute_provider_baselines(payments.rows)
    )


def payment_to_p95() -> Column:
    """Return the ratio of the payment to the provider's p95, or null if p95 is not positive."""
    p95 = col("provider_p95")
    return when(p95 > 0, col(PAYMENT) / p95)


def clean_claims(raw: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Build ``claims_clean`` from the raw table and the result of ``find_duplicate_ids``."""
    claims = drop_invalid_claim_ids(
        derive_features(raw).select(*FEATURES), duplicate_ids
    )
    claims = with_provider_baselines(claims)
    return conform(
        claims.withColumn("amt_to_p95_ratio", payment_to_p95()), CLAIMS_CLEAN
    )
