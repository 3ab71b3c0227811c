"""Write web pages as WARC 1.1 archives, with one gzip member per record."""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    replace,
    sha1,
    when,
)

from claimsieve.llm.columns import null_to_empty
from claimsieve.operators.skew import attach
from claimsieve.sources.files import Location

NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record count.

    ``folder`` must be new or empty, and accessible through Arrow from every executor.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest page id
    stores the payload and the others become revisit records. Null ids sort lowest, and all rows
    tied for the largest id store the payload. Null ``html`` is written as an empty payload and a
    null URL as ``NO_URL``. Empty input produces no files.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()

    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha1("payload"))
    originals = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    captures = attach(payloads, originals, ["digest"])
    records = captures.select(
        _record(captured_at or datetime.now(timezone.utc)).alias("record")
    )
    partition_counts = records.mapInArrow(
        partial(_write_partition, target.uri), "n_records long"
    )
    return partition_counts.agg(F.sum("n_records")).first()[0] or 0


def _record(captured_at: datetime) -> Column:
    page_id = col("page_id")
    original_id = col("original")
    payload = col("payload")
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(page_id),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_newlines(coalesce("url", lit(NO_URL))),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id(original_id)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _format_header("WARC/1.1", fields), http_header, body, lit(b"\r\n\r\n")
    )


def _build_record_id(page_id: Column) -> Column:
    """Build a record id that embeds the page id, so readers can resolve revisits without a join."""
    urn = concat_ws(
        ":", lit("urn:page"), null_to_empty(page_id.cast("string")), "digest"
    )
    return concat(lit("<"), urn, lit(">"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _escape_newlines(url: Column) -> Column:
    return replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _write_partition(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one archive and yield its record count.

    The archive is written to a hidden temporary file and then renamed, so failed or retried tasks
    do not leave partial or duplicate archives.
    """
    records = (record.as_py() for batch in batches for record in batch.column(0))
    if (first := next(records, None)) is None:
        return
    file_system, folder = FileSystem.from_uri(folder_uri)
    task_context, n_records = TaskContext.get(), 0
    temp_path = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    with file_system.open_output_stream(temp_path, buffer_size=2**20) as archive:
        for record in chain([first], records):
            compressor = zlib.compressobj(wbits=_GZIP_WBITS)
            archive.write(compressor.compress(record) + compressor.flush())
            n_records += 1
    file_system.move(
        temp_path, f"{folder}/part-{task_context.partitionId():06d}.warc.gz"
    )
    yield pa.record_batch({"n_records": [n_records]})
