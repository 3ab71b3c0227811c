"""Profile the raw table and detect data-quality issues that cleaning silently ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StringType

from claimsieve.functions.dates import NO_DATE, parse_date
from claimsieve.schemas import CLAIM, MONEY_TOTAL, PATIENT, PAYMENT, PROVIDER
from claimsieve.screening.features import (
    DATE_COLUMNS,
    find_duplicate_ids,
    drop_invalid_claim_ids,
)

# Raw columns that should be consistent across all of a beneficiary's claims.
IDENTITY_COLUMNS = (
    "bene_birth_dt",
    "bene_death_dt",
    "bene_sex_ident_cd",
    "bene_race_cd",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and numeric range or max length.

    Supports string and numeric columns. The table is scanned once, and each distinct value is
    evaluated only once.
    """
    is_string = [isinstance(field.dataType, StringType) for field in df.schema]
    cells = df.select(posexplode(array(*(col(n).cast("string") for n in df.columns))))
    positions = df.sparkSession.range(len(is_string), numPartitions=1).toDF("pos")
    counts = (
        cells.groupBy("pos", "col")
        .count()
        .unionByName(positions, allowMissingColumns=True)
    )
    value, col_index = col("col"), col("pos")
    numeric_value = when(~lit(is_string)[col_index], value.try_cast(MONEY_TOTAL))
    profile = counts.groupBy(col_index).agg(
        coalesce(F.sum(when(value.isNull(), col("count"))), lit(0)).alias("n_null"),
        count(value).alias("n_distinct"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(when(lit(is_string)[col_index], length(value))).alias("max_length"),
    )
    return profile.select(
        lit(df.columns)[col_index].alias("column_name"), *profile.columns[1:]
    )


def find_date_issues(raw: DataFrame) -> DataFrame:
    """Find unparseable or out-of-order dates, returning one row per claim and issue."""
    projected = raw.select(CLAIM, PROVIDER, PAYMENT, *DATE_COLUMNS.values())
    claims = drop_invalid_claim_ids(projected, find_duplicate_ids(raw))
    dates = {role: col(f"{role}_day") for role in DATE_COLUMNS}
    issues = {
        f"unreadable_{role}": (col(name) != NO_DATE) & dates[role].isNull()
        for role, name in DATE_COLUMNS.items()
    }
    issues["reversed"] = dates["thru"] < dates["from"]
    issues["before_birth"] = dates["from"] < dates["birth"]
    issues["after_death"] = dates["from"] > dates["death"]
    issue_col = explode(array(*(when(cond, issue) for issue, cond in issues.items())))
    return (
        claims.withColumns(
            {f"{r}_day": parse_date(col(n)) for r, n in DATE_COLUMNS.items()}
        )
        .select(CLAIM, issue_col.alias("issue"), PROVIDER, PAYMENT)
        .dropna(subset="issue")
    )


def find_identity_conflicts(raw: DataFrame) -> DataFrame:
    """Return the mode and mismatch count per beneficiary and conflicting identity column."""
    projected = raw.select(CLAIM, col("desynpuf_id").alias(PATIENT), *IDENTITY_COLUMNS)
    claims = drop_invalid_claim_ids(projected, find_duplicate_ids(raw))
    identities = (
        claims.dropna(subset=PATIENT).groupBy(PATIENT, *IDENTITY_COLUMNS).count()
    )
    n_claims = col("count")
    return (
        identities.unpivot(
            [PATIENT, "count"], list(IDENTITY_COLUMNS), "column_name", "value"
        )
        .dropna(subset="value")
        .groupBy(PATIENT, "column_name", "value")
        .agg(F.sum(n_claims).alias("count"))
        .groupBy(PATIENT, "column_name")
        .agg(
            count("*").alias("n_values"),
            min_by("value", struct(-n_claims, "value")).alias("usual_value"),
            F.max(n_claims).alias("n_usual"),
            (F.sum(n_claims) - F.max(n_claims)).alias("n_other"),
        )
        .filter(col("n_values") > 1)
    )
