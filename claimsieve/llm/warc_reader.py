"""Read gzipped WARC archives in parallel, without an index.

Archives are split into byte ranges. Each task scans its range for the gzip magic bytes until it
finds a valid record boundary, then reads every record that starts within the range.
"""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha1,
    substring_index,
    when,
)

from claimsieve.llm.batches import SLICE_BYTES
from claimsieve.llm.warc_writer import NO_URL

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**13
# Deflate copies at most this many bytes verbatim before it inserts a block header.
_MAX_STORED_BLOCK_BYTES = 2**16
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_MEMBER_SCHEMA = (
    "archive string, offset long, head string, http_head string, payload binary"
)


class GzipMember(NamedTuple):
    head: bytes
    block: bytes
    end: int


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into a DataFrame with one row per record.

    The columns are ``archive``, ``offset``, ``record_type``, ``record_id``, ``url``, ``payload``,
    ``payload_bytes`` and ``payload_digest``. For revisit records, the last two come from the
    headers. Archives created by ``write_archives`` also populate ``page_id`` and, for revisits,
    ``refers_to`` (the original page's id).

    Missing headers become null, and the result is empty if there are no files. A corrupt archive
    fails the job instead of silently dropping records.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select(col("_metadata.file_path").alias("uri"), "length")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.filter(col("length") > 0).withColumn("start", explode(start_offsets))
    ranges = ranges.withColumn("stop", least(col("start") + range_bytes, "length"))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // max(range_bytes, 2**26)
    )
    members = ranges.repartition(n_partitions).mapInArrow(_read_ranges, _MEMBER_SCHEMA)

    record_type = _extract_header_field("WARC-Type")
    record_id = _extract_header_field("WARC-Record-ID")
    is_revisit = record_type == "revisit"
    declared_bytes = _extract_header_field("Content-Length", "http_head").try_cast(
        "long"
    )
    declared_digest = substring_index(
        _extract_header_field("WARC-Payload-Digest"), ":", -1
    )
    return members.select(
        _parse_page_id(record_id).alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        _parse_page_id(_extract_header_field("WARC-Refers-To")).alias("refers_to"),
        nullif(_extract_header_field("WARC-Target-URI"), lit(NO_URL)).alias("url"),
        record_id.alias("record_id"),
        *("archive", "offset", "payload"),
    )


def _extract_header_field(name: str, header_col: str = "head") -> Column:
    return get(
        regexp_extract_all(header_col, lit(rf"\r\n(?i:{name}):[ \t]*([^\r\n]*)")), 0
    )


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        for offset, (header, block, _) in _iter_members_in_range(**byte_range):
            is_http = block.startswith(b"HTTP/")
            http_header, _, payload = (
                block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
            )
            rows.append(
                {
                    "archive": byte_range["uri"],
                    "offset": offset,
                    "head": header.decode(errors="replace"),
                    "http_head": http_header.decode(errors="replace"),
                    "payload": payload,
                }
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_members_in_range(
    uri: str, length: int, start: int, stop: int
) -> Iterator[tuple[int, GzipMember]]:
    """Yield ``(offset, member)`` for each gzip member that starts within the byte range."""
    file_system, path = FileSystem.from_uri(uri)
    with io.BufferedReader(file_system.open_input_file(path), 2**20) as file:
        boundaries = (
            pos
            for pos in _find_magic_offsets(file, start, stop)
            if _is_member_boundary(file, pos, length)
        )
        if (offset := next(boundaries, None) if start else 0) is None:
            return
        while offset < stop and (member := _read_member_at(file, offset)):
            yield offset, member
            offset = member.end
        # The next range would silently skip records just before corrupt data, so check those too.
        if offset < stop or not _is_member_boundary(file, offset, length):
            raise ValueError(f"{uri} is damaged at or soon after byte {offset}")


def _find_magic_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for offset in range(start, stop, _READ_BYTES):
        file.seek(offset)
        window = file.read(min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1)
        yield from (
            offset + match.start() for match in re.finditer(_GZIP_MAGIC, window)
        )


def _is_member_boundary(file: BinaryIO, offset: int, length: int) -> bool:
    """Return whether ``offset`` is a real member boundary rather than gzip data inside a payload.

    Consecutive valid members must reach EOF or span more than a stored deflate block can hold.
    """
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES, length)
    while offset < lookahead_end and (member := _read_member_at(file, offset)):
        offset = member.end
    return offset >= lookahead_end


def _read_member_at(file: BinaryIO, offset: int) -> GzipMember | None:
    """Read the gzip member at ``offset``; return None unless it holds exactly one WARC record."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    record = bytearray()
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            record += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            record[: len(_VERSION_PREFIX)]
        ):
            return None
    header, _, body = bytes(record).partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if length_match is None or body[int(length_match[1]) :] != _BLANK_LINE:
        return None
    return GzipMember(
        header,
        body[: int(length_match[1])],
        file.tell() - len(decompressor.unused_data),
    )
