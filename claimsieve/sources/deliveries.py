"""Read CSV deliveries in a single scan, regardless of the number of files and column layouts.

Each line is joined to the layout parsed from its file's header, so large files are still split
across tasks and lines are not shuffled.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    last,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from claimsieve.errors import MissingInputError
from claimsieve.functions.csv_text import null_if_missing, split_fields
from claimsieve.functions.numbers import to_amount, to_integer
from claimsieve.operators.ordered import top_n_per_group
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.sizes import fits_broadcast
from claimsieve.operators.skew import attach
from claimsieve.schemas import CLAIMS_RAW
from claimsieve.session import session_settings
from claimsieve.sources.files import Location
from claimsieve.sources.folders import SourceFolder, find_sources, source_name

# Line classification outcomes. The last two are rejection reasons.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
BROKEN_QUOTING = "broken_quoting"
SURPLUS_FIELDS = "surplus_fields"

INTEGER_COLUMNS = [f.name for f in CLAIMS_RAW if isinstance(f.dataType, IntegralType)]
AMOUNT_COLUMNS = [f.name for f in CLAIMS_RAW if isinstance(f.dataType, DecimalType)]
TEXT_COLUMNS = [
    name for name in CLAIMS_RAW.names if name not in INTEGER_COLUMNS + AMOUNT_COLUMNS
]

# Maps each column kind to its raw columns and the function that parses their values.
COLUMN_KINDS = {
    "texts": (TEXT_COLUMNS, null_if_missing),
    "integers": (INTEGER_COLUMNS, to_integer),
    "amounts": (AMOUNT_COLUMNS, to_amount),
}

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
# Spark's default 4 MB file open cost packs the largest of many small files into a single task.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_DEFAULT_OPEN_COST = "256k"
_PREVIEW_LINES_PER_RECORD = 20


class Deliveries:
    """The lines of a set of CSV files, with methods to parse them into records.

    ``lines`` has ``file_name``, ``line_no``, ``line_text``, ``is_header`` and ``layout`` columns.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def classified(self) -> DataFrame:
        """Return every line with its parsed ``fields`` and classification ``outcome``."""
        text, fields = col("line_text"), col("fields")
        outcome = (
            when(col("is_header"), HEADER)
            .when(text == "", EMPTY)
            .when(fields.isNull(), BROKEN_QUOTING)
            .when(size(fields) > col("layout.n_columns"), SURPLUS_FIELDS)
            .otherwise(ACCEPTED)
        )
        # Wrap the split in a generator so that downstream filters do not re-evaluate it.
        parsed_fields = explode(array(split_fields(text)))
        return self.lines.withColumn("fields", parsed_fields).withColumn(
            "outcome", outcome
        )

    def accepted(self) -> DataFrame:
        """Return the classified lines that contain a loadable record."""
        return self.classified().filter(col("outcome") == ACCEPTED)

    def records(self) -> DataFrame:
        """Return accepted records with ``file_name``, ``line_no`` and the 43 typed raw columns."""
        return with_raw_columns(self.accepted(), "file_name", "line_no")

    def preview(self, n_records: int = 5) -> DataFrame:
        """Return the first ``n_records`` accepted records of each file.

        The rest of a file is parsed only if its leading lines contain too few records.
        """
        in_head = col("line_no") <= _PREVIEW_LINES_PER_RECORD * n_records
        head_records = Deliveries(self.lines.filter(in_head)).accepted()
        completed_files = (
            head_records.groupBy("file_name").count().filter(col("count") >= n_records)
        )
        remaining_lines = attach(
            self.lines.filter(~in_head), completed_files, ["file_name"], "left_anti"
        )
        candidates = head_records.unionByName(Deliveries(remaining_lines).accepted())
        first_records = top_n_per_group(
            candidates, ["file_name"], ["line_no"], n_records, "place"
        )
        return with_raw_columns(first_records, "file_name", "line_no")

    def judged(self) -> DataFrame:
        """Classify each record once, returning ``file_name``, the raw columns and ``is_rejected``.

        For rejected records, ``rejection`` holds the file name, line number, ``reason`` and text.
        """
        rejection = struct(
            "file_name", "line_no", col("outcome").alias("reason"), "line_text"
        )
        status_columns = {
            "is_rejected": is_rejected(),
            "rejection": when(is_rejected(), rejection),
        }
        records = self.classified().filter(~col("outcome").isin(HEADER, EMPTY))
        return with_raw_columns(
            records.withColumns(status_columns), "file_name", *status_columns
        )


def is_rejected() -> Column:
    """Check whether a classified line contains a malformed record."""
    return col("outcome").isin(BROKEN_QUOTING, SURPLUS_FIELDS)


def parse_header_names(header: Column) -> Column:
    """Parse a header line into unquoted, lowercase column names, without trimming whitespace."""
    lowercase_header = lower(header)
    return coalesce(split_fields(lowercase_header), split(lowercase_header, ","))


def extract_fields(kind: str) -> Column:
    """Extract a classified line's fields for one of the ``COLUMN_KINDS``; null where missing."""
    return transform(col("layout")[kind], lambda position: get("fields", position))


def extract_typed_value(column: str) -> Column:
    """Extract and convert one raw column from a classified line, without converting the others."""
    kind = next(kind for kind, (names, _) in COLUMN_KINDS.items() if column in names)
    names, convert = COLUMN_KINDS[kind]
    return convert(get("fields", col("layout")[kind][names.index(column)]))


def with_raw_columns(
    classified_lines: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` and the 43 typed raw columns from classified lines."""
    converted = classified_lines.withColumns(
        {
            kind: transform(extract_fields(kind), convert)
            for kind, (_, convert) in COLUMN_KINDS.items()
        }
    )
    field_exprs = {
        n: f"{kind}[{i}]"
        for kind, (names, _) in COLUMN_KINDS.items()
        for i, n in enumerate(names)
    }
    cast_exprs = (
        f"TRY_CAST({field_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in CLAIMS_RAW
    )
    return converted.selectExpr(*passthrough_columns, *cast_exprs)


def deliveries_from_table(file_lines: DataFrame) -> Deliveries:
    """Build ``Deliveries`` from a table of ``file_name``, ``line_no`` and ``line_text``."""
    header_keys = file_lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    layouts = attach(
        file_lines, header_keys, ["file_name", "line_no"], "left_semi"
    ).select(
        "file_name",
        col("line_no").alias("header_no"),
        _parse_header_layout(col("line_text")).alias("layout"),
    )
    lines = attach(file_lines, layouts, ["file_name"])
    is_header = col("line_no") == col("header_no")
    return Deliveries(lines.withColumn("is_header", is_header).drop("header_no"))


def open_deliveries(
    spark: SparkSession, folder: str
) -> AbstractContextManager[Deliveries]:
    """Open a folder's CSV sources. Write or snapshot derived DataFrames inside the context."""
    sources = find_sources(spark, folder)
    if not sources.of_format("csv"):
        raise MissingInputError(f"No CSV claim files found in {folder}")
    return open_files(sources, sources.of_format("csv"))


@contextmanager
def open_files(sources: SourceFolder, names: Sequence[str]) -> Iterator[Deliveries]:
    """Open the named sources. Inside the context, file splits stay stable as executors scale."""
    if missing := sorted(set(names) - set(sources.entries)):
        raise MissingInputError(
            f"{sources.location.path} no longer holds {', '.join(missing)}"
        )
    spark = sources.location.spark
    text_df = spark.read.text(
        list(map(sources.path, names)), lineSep="\n", recursiveFileLookup=True
    )
    n_splits = (
        spark.conf.get(_MIN_SPLITS, None) or spark.sparkContext.defaultParallelism
    )
    open_cost = spark.conf.get(_OPEN_COST, None) or _DEFAULT_OPEN_COST
    with session_settings(spark, {_MIN_SPLITS: str(n_splits), _OPEN_COST: open_cost}):
        yield number_lines(with_file_split(text_df), sources.location)


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their file split metadata."""
    line = col("value")
    line_without_cr = when(line.endswith("\r"), line.substr(lit(1), length(line) - 1))
    return text_df.select(
        coalesce(line_without_cr, line).alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def number_lines(text_df: DataFrame, folder: Location) -> Deliveries:
    """Add line numbers and file layouts to the output of ``with_file_split``.

    The first pass computes per-split metadata, which later passes join back to the lines. Lines are
    not cached, so the job fails if the files change between passes. The part files of a source are
    numbered as a single file with one header.
    """
    text_df = text_df.withColumn("row_id", monotonically_increasing_id())
    splits = snapshot(_describe_splits(text_df, folder))
    splits = broadcast(splits) if fits_broadcast(splits) else splits
    offset = col("row_id") - col("first_row_id")
    files_changed_error = raise_error(
        f"The files in {folder.path} changed while they were read"
    )
    offset = when(offset.between(0, col("n_lines") - 1), offset).otherwise(
        files_changed_error
    )
    lines = text_df.join(splits, ["file_path", "file_block_start"], "left").select(
        "file_name",
        (col("lines_before") + offset + 1).alias("line_no"),
        "line_text",
        ((offset == 0) & (col("file_block_start") == 0)).alias("is_header"),
        "layout",
    )
    return Deliveries(lines)


def _describe_splits(text_df: DataFrame, folder: Location) -> DataFrame:
    splits = text_df.groupBy("file_path", "file_block_start").agg(
        count("*").alias("n_lines"),
        F.min("row_id").alias("first_row_id"),
        min_by("line_text", "row_id").alias("first_line"),
        # collect_set makes Spark hash-aggregate these few groups instead of sorting all lines.
        collect_set(col("file_block_start") == 0)[0].alias("has_header"),
    )
    running_window = Window.partitionBy("file_name").orderBy(
        "file_path", "file_block_start"
    )
    header_layout = when(col("has_header"), _parse_header_layout(col("first_line")))
    repeated_headers = count_if("has_header").over(running_window) - 1
    return splits.withColumn("file_name", source_name(col("file_path"), folder)).select(
        *("file_name", "file_path", "file_block_start", "first_row_id", "n_lines"),
        (
            F.sum("n_lines").over(running_window) - col("n_lines") - repeated_headers
        ).alias("lines_before"),
        last(header_layout, ignorenulls=True).over(running_window).alias("layout"),
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the column count and, per kind, each raw column's first 0-based index (-1 if missing)."""
    return transform(array(parse_header_names(header)), _column_positions)[0]


def _column_positions(names: Column) -> Column:
    def find_position(column: Column) -> Column:
        return (array_position(names, column) - 1).cast("int")

    positions = (
        transform(lit(columns), find_position).alias(k)
        for k, (columns, _) in COLUMN_KINDS.items()
    )
    return struct(size(names).alias("n_columns"), *positions)
