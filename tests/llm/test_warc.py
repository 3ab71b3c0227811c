"""Tests that WARC archives read back intact at any split size. Some are deliberately corrupt."""

import gzip
import hashlib
import random

import pytest

from claimsieve.functions.rows import create_literal_df
from claimsieve.llm.queries import archived_pages
from claimsieve.llm.warc_reader import read_archives
from claimsieve.llm.warc_writer import write_archives
from tests.llm.corpus import (
    PAGES_SCHEMA,
    run_reference_query,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def test_query_matches_reference_sql(spark, tmp_path, either_route):
    bodies = ["x" * 999, "é" * 500, generate_text(0, 500), None]
    pages = create_literal_df(
        spark, [(n, f"http://h/{n}", bodies[n % 4]) for n in range(200)], PAGES_SCHEMA
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_reference_query("archived_pages", str(tmp_path), "pages")
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("range_bytes", [997, 2**24])
def test_edge_case_pages_round_trip(spark, tmp_path, range_bytes):
    large_html = generate_text("large", 30_000)
    rows = [
        (1, None, None),
        (2, "http://h/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
        (3, "", ""),
    ]
    rows += [
        (-4, "http://h/é", large_html),
        (None, "u", large_html),
        (5, "u", large_html),
        (5, "u", large_html),
    ]
    pages = add_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA), "payload", "digest", "original"
    )
    archive_dir = str(tmp_path / "web archive")
    assert write_archives(pages.coalesce(2), archive_dir) == 7

    records = read_archives(spark, archive_dir, range_bytes).collect()
    assert len(records) == 7
    for record in records:
        _, url, html = next(row for row in rows if row[0] == record.page_id)
        payload = (html or "").encode()
        is_revisit = record.page_id in (-4, None)
        assert record.url == (url and url.replace("\r\n", "%0D%0A"))
        assert record[1:3] == (len(payload), hashlib.sha1(payload).hexdigest())
        expected = ("revisit", 5, b"") if is_revisit else ("response", None, payload)
        assert (record.record_type, record.refers_to, record.payload) == expected
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)


@pytest.mark.parametrize("range_bytes", [1, 61, 500])
def test_archive_nested_in_payload_is_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 9,
        make_gzip_member(b"inner") * 3,
        b"",
        b"last",
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(make_gzip_member(block, level=0) for block in blocks)
    )
    records = (
        read_archives(spark, str(tmp_path), range_bytes)
        .select("offset", "payload")
        .collect()
    )
    assert [payload for _, payload in sorted(records)] == blocks


def test_corruption_just_after_split_start_fails_job(spark, tmp_path):
    first, *rest = (
        make_gzip_member(random.Random(n).randbytes(3_000)) for n in range(40)
    )
    (tmp_path / "a.warc.gz").write_bytes(
        first + rest[0] + rest[1][:-20] + b"".join(rest[2:])
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path), len(first)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    )
    assert read_archives(spark, str(tmp_path)).collect() == []
