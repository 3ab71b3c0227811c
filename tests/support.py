"""Helpers for building small test inputs and comparing results."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve import schemas
from claimsieve.definitions import RelationRegistry

TABLE_SCHEMAS = {
    "claims_raw": schemas.CLAIMS_RAW,
    "claim_file_lines": schemas.CLAIM_FILE_LINES,
    "claim_feed": schemas.CLAIM_FEED,
    "claim_reviews": schemas.CLAIM_REVIEWS,
}
DEFINITIONS = RelationRegistry()

_COLUMN_ALIASES = {
    "patient": "desynpuf_id",
    "born": "bene_birth_dt",
    "died": "bene_death_dt",
    "state": schemas.STATE,
    "plan": "plan_cvrg_mos_num",
    "hospital": "bene_hi_cvrage_tot_mons",
    "kidney": "sp_chrnkidn",
    "start": schemas.FROM_DATE,
    "end": schemas.THRU_DATE,
    "diagnosis": schemas.DIAGNOSIS,
    "provider": schemas.PROVIDER,
    "procedure": schemas.PROCEDURE,
    "pay": schemas.PAYMENT,
    "deductible": "line_bene_ptb_ddctbl_amt_1",
    "coinsurance": "line_coinsrnc_amt_1",
}


def claim(clm_id: int | None, **values) -> dict:
    """Build a synthetic raw claim from column names or aliases. Omitted columns are written as null."""
    return {"clm_id": clm_id} | {
        _COLUMN_ALIASES.get(name, name): v for name, v in values.items()
    }


def make_sample_claims() -> list[dict]:
    """Build a claim history small enough to verify screening results by hand."""
    columns = (
        "patient",
        "diagnosis",
        "provider",
        "procedure",
        "start",
        "end",
        "plan",
        "kidney",
    )
    rows = [
        ("A", "401", 1, "99213", "20090101", "20090110", 12, 2, 10, 2),
        ("A", "401", 1, "99213", "20090110", "20090110", 12, 2, 20, 4),
        ("B", "250", 1, "99213", "20090201", "20090201", 12, 1, 30, 6),
        ("B", "585", 2, "99213", "20090301", "20090301", 12, 1, 40, 8),
        ("C", "250", 1, "99213", "20090401", "20090401", 0, 2, 1000, 0),
        ("D", "585", 2, "90935", "20090501", "20090501", 12, 2, 100, 20),
        ("E", "401", 3, "G0001", "20090601", "20090601", 12, 2, 50, 10),
        ("E", "250", 3, "G0002", "20090601", "20090601", 12, 2, 50, 10),
        ("E", "272", 3, "G0003", "20090601", "20090601", 12, 2, 50, 10),
    ]
    return [
        claim(clm_id, pay=pay, coinsurance=coinsurance, **dict(zip(columns, values)))
        for clm_id, (*values, pay, coinsurance) in enumerate(rows, 1)
    ]


def make_message(
    msg_id: int, hour: float, clm_id: int | None, void=False, delay=0.0, **values
) -> dict:
    """Build a synthetic feed row sent ``hour`` hours into 2025 and received ``delay`` hours later."""
    envelope = {"msg_id": msg_id, "sent_at": at(hour), "received_at": at(hour + delay)}
    return envelope | {"is_void": void} | claim(clm_id, **values)


def make_review(
    review_id: int, hour: float, clm_id: int, is_fraud: bool | None
) -> dict:
    """Build a synthetic claim review timestamped ``hour`` hours into 2025."""
    return {
        "review_id": review_id,
        "clm_id": clm_id,
        "reviewed_at": at(hour),
        "is_fraud": is_fraud,
    }


def at(hour: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hour)


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file. Money columns accept numbers or strings."""
    money_columns = {field.name for field in schema if field.dataType == schemas.MONEY}
    converted_rows = [
        {
            k: Decimal(str(v)) if k in money_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in rows)
    pq.write_table(pa.Table.from_pylist(converted_rows, to_arrow_schema(schema)), path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over ``data_dir``, substituting any tables given in ``overrides``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            stored_table = pq.read_table(f"{data_dir}/{name}.parquet")
            connection.register(name, overrides.get(name, stored_table))
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the reference SQL definition of the named relation."""
    return run_sql(DEFINITIONS[name], data_dir, **overrides)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in columns:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-10,
                2e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def collect_by_key(df: DataFrame, column: str, key: str = schemas.CLAIM) -> dict:
    """Collect a small DataFrame into a dict mapping ``key`` to ``column``. Keys must be unique."""
    pairs = df.select(key, column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
