"""Column names and schema definitions for the input and stage tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimsieve.errors import DataQualityError

CLAIM = "clm_id"
PATIENT = "bene_id"
PROVIDER = "prf_physn_npi_1"
DIAGNOSIS = "icd9_dgns_cd_1"
PROCEDURE = "hcpcs_cd_1"
PAYMENT = "line_nch_pmt_amt_1"
FROM_DATE = "clm_from_dt"
THRU_DATE = "clm_thru_dt"
STATE = "sp_state_code"
COUNTY = "bene_county_cd"
SCORE = "anomaly_score"

RULES = ("rule_dup", "rule_cov", "rule_mismatch", "rule_upcode", "rule_liability")

# Sort keys for a claim's messages; the latest message holds the current version.
VERSION_ORDER = ("sent_at", "msg_id")

# The chronic-condition indicators of a claim file, in file order: 1 is present, 2 is absent.
CHRONIC_CONDITIONS = (
    "sp_alzhdmta",
    "sp_chf",
    "sp_chrnkidn",
    "sp_cncr",
    "sp_copd",
    "sp_depressn",
    "sp_diabetes",
    "sp_ischmcht",
    "sp_osteoprs",
    "sp_ra_oa",
    "sp_strketia",
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# The 43 columns of a claim file, in file order. Dates are YYYYMMDD strings; "0" means missing.
CLAIMS_RAW = StructType(
    _fields(StringType(), "desynpuf_id", "bene_birth_dt", "bene_death_dt")
    + _fields(
        StringType(),
        "bene_sex_ident_cd",
        "bene_race_cd",
        "bene_esrd_ind",
        STATE,
        COUNTY,
    )
    + _fields(IntegerType(), "bene_hi_cvrage_tot_mons", "bene_smi_cvrage_tot_mons")
    + _fields(IntegerType(), "bene_hmo_cvrage_tot_mons", "plan_cvrg_mos_num")
    + _fields(IntegerType(), *CHRONIC_CONDITIONS)
    + _fields(MONEY, "medreimb_ip", "benres_ip", "pppymt_ip")
    + _fields(MONEY, "medreimb_op", "benres_op", "pppymt_op")
    + _fields(MONEY, "medreimb_car", "benres_car", "pppymt_car")
    + _fields(LongType(), CLAIM)
    + _fields(StringType(), FROM_DATE, THRU_DATE, DIAGNOSIS)
    + _fields(LongType(), PROVIDER)
    + _fields(StringType(), PROCEDURE)
    + _fields(MONEY, PAYMENT, "line_bene_ptb_ddctbl_amt_1", "line_coinsrnc_amt_1")
    + _fields(StringType(), "line_prcsg_ind_cd_1", "line_icd9_dgns_cd_1")
)

CLAIM_FILE_LINES = StructType(
    _fields(StringType(), "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line_text")
)

CLAIM_FEED = StructType(
    _fields(LongType(), "msg_id")
    + _fields(TimestampNTZType(), "sent_at", "received_at")
    + _fields(BooleanType(), "is_void")
    + CLAIMS_RAW.fields
)

CLAIM_REVIEWS = StructType(
    _fields(LongType(), "review_id", CLAIM)
    + _fields(TimestampNTZType(), "reviewed_at")
    + _fields(BooleanType(), "is_fraud")
    + _fields(StringType(), "review_note")
)

CLAIMS_CLEAN = StructType(
    _fields(LongType(), CLAIM)
    + _fields(StringType(), PATIENT)
    + _fields(LongType(), PROVIDER)
    + _fields(StringType(), STATE, COUNTY)
    + _fields(IntegerType(), "age")
    + _fields(StringType(), "sex", "race")
    + _fields(IntegerType(), "coverage_mos", "chronic_ckd")
    + _fields(DateType(), FROM_DATE, THRU_DATE)
    + _fields(IntegerType(), "los_days")
    + _fields(StringType(), DIAGNOSIS, PROCEDURE)
    + _fields(MONEY, PAYMENT, "pt_liability", "total_reimb")
    + _fields(DoubleType(), "provider_median", "provider_p95", "amt_to_p95_ratio")
)

RULE_FLAGS = StructType(
    _fields(LongType(), CLAIM)
    + _fields(BooleanType(), *RULES)
    + _fields(IntegerType(), "rule_count")
)

PROVIDER_RISK = StructType(
    _fields(LongType(), PROVIDER)
    + _fields(IntegerType(), "claims_cnt")
    + _fields(DoubleType(), "median_payment", "flag_rate")
    + _fields(IntegerType(), "unique_hcpcs_cnt")
    + _fields(DoubleType(), "risk_score")
)

CLAIMS_SCORED = StructType(
    _fields(LongType(), CLAIM)
    + _fields(DoubleType(), SCORE)
    + _fields(IntegerType(), "rule_count")
    + _fields(BooleanType(), "is_priority")
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``df`` in order and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def require_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the schema's columns from ``df``, raising if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{f.name} is {actual_types.get(f.name, 'missing')}, expected {f.dataType.simpleString()}"
        for f in schema
        if actual_types.get(f.name) != f.dataType.simpleString()
    ]
    if errors:
        raise DataQualityError(
            f"{label} does not match its schema: " + "; ".join(errors)
        )
    return df.select(*schema.names)
