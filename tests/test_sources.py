"""Tests for reading deliveries, mixed-format folders and databases, using synthetic malformed files."""

import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from claimsieve.functions.csv_text import MISSING_VALUES, split_fields
from claimsieve.functions.numbers import to_amount, to_integer
from claimsieve.functions.rows import create_literal_df
from claimsieve.quality.delivery_audits import profile_folder, summarise_sources
from claimsieve.schemas import CLAIM, CLAIMS_RAW, PAYMENT, PROCEDURE, STATE
from claimsieve.sources.deliveries import open_deliveries
from claimsieve.sources.mixed import conform_to_raw
from tests.support import collect_by_key


@pytest.fixture
def folder(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return landing_dir


def apply_converter(spark, converter, values):
    df = create_literal_df(spark, zip(values), "text string")
    return [row[0] for row in df.select(converter(col("text"))).collect()]


def test_split_fields_round_trips_csv(spark):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a,"\\ é$1', k=rng.randrange(4)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ] + [['x"' * 50_000, ""], ["a,"] * 5_000]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    assert (
        apply_converter(spark, split_fields, buffer.getvalue().splitlines()) == records
    )
    unclosed_quotes = ['a,"cut', '"a""', '"', 'a"b,"c']
    assert apply_converter(spark, split_fields, unclosed_quotes) == [None] * len(
        unclosed_quotes
    )


def test_quoting_opens_only_at_field_start(spark):
    lines = ['5" tube,x', '"a"b"c,d', 'a""b,""""', '"a,"b",c', ' "a,b"']
    assert apply_converter(spark, split_fields, lines) == list(csv.reader(lines))


def test_to_integer_parses_valid_values_and_nulls_invalid(spark):
    cases = {
        "12": 12,
        "12.0": 12,
        " +12 ": 12,
        "-3.": -3,
        "8.87E+14": 887 * 10**12,
        "120e-1": 12,
    }
    cases |= {"0e99": 0, "-.0": 0, "007": 7}
    cases |= {str(2**63 - 1): 2**63 - 1, f"{2**63 - 1}.00": 2**63 - 1}
    invalid = [
        "abc",
        "1.5",
        "1.0000000000000000000001",
        str(2**63),
        "1e999999999",
        "1e-999999999",
    ]
    invalid += [
        "１２",
        "1 2",
        "\t1",
        "",
        ".",
        "-",
        "e5",
        "1e",
        "inf",
        "0x1F",
        "12d",
        None,
    ]
    assert apply_converter(spark, to_integer, [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_to_amount_parses_valid_values_and_nulls_invalid(spark):
    cases = {
        "10.5": "10.50",
        "-20": "-20",
        "1.005": "1.01",
        "-1.005": "-1.01",
        " .5 ": "0.5",
    }
    cases |= {
        "1.00499999999999999999": "1",
        "1.5e2": "150",
        "1e-999999999": "0",
        "0e99": "0",
    }
    cases |= {"9999999999999999.994": "9999999999999999.99", "5.": "5"}
    invalid = [
        "$5",
        "1,250.00",
        "(5.00)",
        "inf",
        "NaN",
        "9999999999999999.995",
        "1e999999999",
        "５",
    ]
    expected = [*map(Decimal, cases.values()), *[None] * len(invalid)]
    assert apply_converter(spark, to_amount, [*cases, *invalid]) == expected


def test_reads_bom_crlf_gzip_and_part_files(spark, folder):
    (folder / "windows.csv").write_bytes(
        b'\xef\xbb\xbf"clm_id",hcpcs_cd_1\r\n1,"A"\r\n2,B\rC\r\n'
    )
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"hcpcs_cd_1,clm_id\nD,3\n"))
    (folder / "parts.csv").mkdir()
    (folder / "parts.csv" / "part-0.csv").write_text("clm_id,hcpcs_cd_1\n4,E\n")
    (folder / "parts.csv" / "part-1.csv").write_text("hcpcs_cd_1,clm_id\nF,5\n")
    (folder / "nothing.csv").touch()
    with open_deliveries(spark, str(folder)) as deliveries:
        assert collect_by_key(deliveries.records(), PROCEDURE) == dict(
            enumerate(["A", "B\rC", *"DEF"], 1)
        )
        assert deliveries.records().filter("clm_id = 5").first()[:2] == ("parts.csv", 3)
    with open_deliveries(spark, str(folder / "windows.csv")) as single_file:
        assert collect_by_key(single_file.records(), "file_name") == {
            1: "windows.csv",
            2: "windows.csv",
        }


def test_load_fails_if_file_changes_between_passes(spark, folder):
    (folder / "a.csv").write_text("clm_id\n12345\n")
    with open_deliveries(spark, str(folder)) as deliveries:
        (folder / "a.csv").write_text("clm_id\n1\n2\n3\n")
        with pytest.raises(Exception, match="changed while they were read"):
            deliveries.records().collect()


def test_missing_value_markers_load_as_null(spark, folder):
    values = [*MISSING_VALUES, "Null", " NA"]
    lines = ["clm_id,hcpcs_cd_1", *(f"{n},{text}" for n, text in enumerate(values))]
    (folder / "a.csv").write_text("\n".join(lines))
    with open_deliveries(spark, str(folder)) as deliveries:
        assert set(collect_by_key(deliveries.records(), PROCEDURE).values()) == {
            None,
            "Null",
            " NA",
        }


def test_preview_skips_any_number_of_malformed_lines(spark, folder):
    (folder / "a.csv").write_text(
        "\n".join(["clm_id", "1", *["", "0,0"] * 200, "2", "3", "4"])
    )
    (folder / "b.csv").write_text("\n".join(["clm_id", *map(str, range(10, 500))]))
    with open_deliveries(spark, str(folder)) as deliveries:
        actual = collect_by_key(deliveries.preview(3), "line_no")
    assert actual == {1: 2, 2: 403, 3: 404, 10: 2, 11: 3, 12: 4}


def test_header_profile(spark, folder):
    (folder / "a.csv").write_text('note,"CLM_ID", hcpcs_cd_1,clm_id\n\n1,2\n"cut\n')
    profile = {
        row.column_name: row[2:] for row in profile_folder(spark, str(folder)).collect()
    }
    assert len(profile) == 45
    assert profile[CLAIM] == ("expected", 2, 2)
    assert profile[" hcpcs_cd_1"] == ("extra", 3, 2)
    assert profile[PROCEDURE] == ("missing", None, 2)


def test_source_format_is_inferred_from_file_extension(spark, folder):
    (folder / "a.txt").write_text(f"clm_id,{PAYMENT}\n1,2.50\n1,1\n,1\n")
    (folder / "b.CSV").write_text("clm_id\n")
    pq.write_table(
        pa.table({"CLM_ID": [1, 2], PAYMENT: [1.25, None]}), folder / "c.Parquet"
    )
    pq.write_table(pa.table({"CLM_ID": [3], PAYMENT: [2.0]}), folder / "d.parquet")
    assert sorted(summarise_sources(spark, str(folder)).collect()) == [
        ("a.txt", "csv", 3, 1, Decimal("4.50")),
        ("b.CSV", "csv", 0, 0, 0),
        ("c.Parquet", "parquet", 2, 2, Decimal("1.25")),
        ("d.parquet", "parquet", 1, 1, 2),
    ]


def test_typed_sources_are_conformed_like_text(spark):
    schema = "CLM_ID double, clm_id long, `a.b` int, Clm_From_Dt date, sp_chf string"
    rows = [(4e14, 9, 0, date(2023, 1, 5), "2.0"), (1.5, 9, 0, None, "x")]
    conformed_df = conform_to_raw(create_literal_df(spark, rows, schema))
    assert conformed_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in CLAIMS_RAW
    ]
    actual = conformed_df.select(CLAIM, "clm_from_dt", "sp_chf").collect()
    assert actual == [(4 * 10**14, "20230105", 2), (None, None, None)]
