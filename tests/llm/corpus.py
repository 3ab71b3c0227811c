"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsieve.functions.rows import create_literal_df
from tests.support import DEFINITIONS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("bcfgjmpqvxz", k=7)) for _ in range(n_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(id, text)`` or ``(id, text, source)`` tuples."""
    records = [
        (i, text, "en", *(rest or ["web"]), text and len(text) or 0)
        for i, text, *rest in rows
    ]
    return create_literal_df(spark, records, DOCUMENTS_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and long texts, null IDs and sources, and a duplicate."""
    duplicate_row = (5, generate_text("repeated", 40), "web")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, generate_text("long", 60_000), None),
        duplicate_row,
        duplicate_row,
        (None, generate_text("anonymous", 30), "web"),
    ]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    default_names = (
        "_fields",
        "_key",
        "key",
        "copy",
        "label",
        "size",
        "host",
        "lot",
        "col",
        "a.b",
    )
    return df.withColumns(
        {name: lit("in the way") for name in (*default_names, *names)}
    )


def run_reference_query(name: str, data_dir: str, table: str) -> pa.Table:
    """Run the named reference SQL query against one corpus table in DuckDB."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(DEFINITIONS[name]).to_arrow_table()
