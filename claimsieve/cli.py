"""Screen medical claims for fraud."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimsieve.catalog import discover_queries
from claimsieve.errors import DataQualityError, MissingInputError
from claimsieve.operators.scratch import scratch_scope
from claimsieve.plans import corrections, ingest
from claimsieve.plans.cycle import run_cycle
from claimsieve.plans.dashboard import read_dashboard, refresh_from_stages
from claimsieve.plans.export import export_tables
from claimsieve.plans.screening_job import (
    STAGE_NAMES,
    StageReport,
    run_screening,
    screen_folder,
)
from claimsieve.plans.stages import STAGE_TABLES
from claimsieve.quality.delivery_audits import profile_headers, summarise_sources
from claimsieve.schemas import CLAIM_FEED, CLAIMS_RAW, require_schema
from claimsieve.session import build_session
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sketches.refresh import add_months
from claimsieve.sources.database import Database
from claimsieve.sources.deliveries import open_deliveries
from claimsieve.sources.folders import find_sources
from claimsieve.sources.warehouse import Warehouse
from claimsieve.streaming.feeds import read_feed_stream, read_reviews_stream
from claimsieve.streaming.ingest import FileIngest
from claimsieve.streaming.joins import ReviewMatches
from claimsieve.streaming.scoring import Baselines, ClaimScoring, RuleAlerts
from claimsieve.streaming.totals import ProviderVelocity, StateTotals
from claimsieve.streaming.versions import CurrentClaims, OverlapFlags

_STREAMING_JOBS = {
    job.name: job
    for job in (
        FileIngest,
        CurrentClaims,
        OverlapFlags,
        RuleAlerts,
        ClaimScoring,
        StateTotals,
        ProviderVelocity,
        ReviewMatches,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if its input is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    if args.run is _describe:
        _describe(args)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsieve").setLevel(logging.INFO)
    spark = build_session(f"claimsieve {args.command}")
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (MissingInputError, DataQualityError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _inspect_sources(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size, header problems and first records of the sources in a folder."""
    summarise_sources(spark, args.folder).orderBy("source_name").show(
        args.rows, truncate=False
    )
    sources = find_sources(spark, args.folder)
    for name in sources.of_format("parquet"):
        spark.read.parquet(sources.path(name)).show(5)
    if sources.of_format("csv"):
        with open_deliveries(spark, args.folder) as deliveries:
            header_issues = profile_headers(deliveries).filter("status != 'expected'")
            header_issues.orderBy("file_name", "column_name").show(
                args.rows, truncate=False
            )
            deliveries.preview().orderBy("file_name", "line_no").show(args.rows)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the warehouse's raw table with the CSV files in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.audit:
        ingest.ingest_with_audit(args.folder, warehouse).orderBy("file_name").show(
            truncate=False
        )
    else:
        report = ingest.ingest_folder(args.folder, warehouse)
        print(f"loaded {report.n_loaded} rows, rejected {report.n_rejected}")


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rows of a database table with the CSV files in a folder."""
    database = Database.from_environment(args.url, args.user)
    print(
        f"loaded {ingest.load_database(spark, args.folder, database, args.table)} rows"
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen a raw table, resuming an interrupted run on the same input."""
    raw = args.raw or Warehouse(spark, args.warehouse).raw
    _print_stages(
        run_screening(
            spark, raw, args.warehouse, _build_settings(args), args.last_stage
        )
    )


def _screen_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and screen the CSV files in a folder."""
    _print_stages(
        screen_folder(spark, args.folder, args.warehouse, _build_settings(args))
    )


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of claim messages into the warehouse's raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    corrections.merge_feed(_read_feed(spark, args.feed), warehouse)
    if args.fold:
        warehouse.raw.fold()
    print(f"claims_raw has {warehouse.raw.read().count()} rows")


def _run_incremental_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder's new CSV files to the raw table, merge a feed and screen all claims."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = _read_feed(spark, args.feed)
    _print_stages(run_cycle(warehouse, args.folder, feed, _build_settings(args)))


def _add_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the months in a Parquet table of raw claims to the warehouse's monthly summaries."""
    raw = require_schema(
        spark.read.parquet(args.claims), CLAIMS_RAW, "The raw claims table"
    )
    add_months(raw, Warehouse(spark, args.warehouse))


def _publish_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables from the warehouse's latest screening run."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_from_stages(warehouse)
    read_dashboard(warehouse)["report_kpis"].show()


def _export_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export published tables to a SQL database, such as a dashboard's data source."""
    database = Database.from_environment(args.url, args.user)
    row_counts = export_tables(Warehouse(spark, args.warehouse), database, args.tables)
    for name, n_rows in row_counts.items():
        print(f"{name}: {n_rows} rows")


def _snapshot_baselines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the baselines from the latest screening run for the alert and scoring streams."""
    warehouse = Warehouse(spark, args.warehouse)
    Baselines.of_published(warehouse, _build_settings(args)).save(warehouse)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the files in a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    job = _STREAMING_JOBS[args.table](warehouse, args.every)
    inputs = [
        (
            args.folder
            if isinstance(job, FileIngest)
            else read_feed_stream(spark, args.folder)
        )
    ]
    if isinstance(job, RuleAlerts):
        inputs.append(Baselines.load(warehouse).fences)
    elif isinstance(job, ClaimScoring):
        inputs.append(Baselines.load(warehouse))
    elif isinstance(job, ReviewMatches):
        if not args.reviews:
            raise MissingInputError(
                f"{job.name} needs the folder of verdicts in --reviews"
            )
        inputs.append(read_reviews_stream(spark, args.reviews))
    job.start(*inputs).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    query = discover_queries()[args.name]
    has_output = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark, args.data_dir, **({"output_dir": args.warehouse} if has_output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _describe(args: argparse.Namespace) -> None:
    """List the queries and streaming jobs, or show the documentation for one."""
    docs = {
        name: inspect.getdoc(job)
        for name, job in (discover_queries() | _STREAMING_JOBS).items()
    }
    summaries = (f"{name:30}{doc.splitlines()[0]}" for name, doc in docs.items())
    sys.stdout.write((docs[args.name] if args.name else "\n".join(summaries)) + "\n")


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return require_schema(spark.read.parquet(path), CLAIM_FEED, "The claim feed")


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        strict=args.strict,
        fractional_variety=args.fractional_variety,
        priority_percentile=args.priority_percentile,
    )


def _parse_percentile(text: str) -> Decimal:
    try:
        return Settings(priority_percentile=Decimal(text)).priority_percentile
    except (ArithmeticError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{text} is not a number from 0 to 1"
        ) from error


def _print_stages(reports: Sequence[StageReport]) -> None:
    for report in reports:
        print(
            f"{report.stage}: {report.n_rows} rows{' (reused)' if report.was_reused else ''}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument(
        "--strict", action="store_true", help="fail on bad ids or dates"
    )
    settings.add_argument(
        "--fractional-variety", action="store_true", help="pro rata points"
    )
    settings.add_argument(
        "--priority-percentile", type=_parse_percentile, help="from 0 to 1"
    )
    settings.set_defaults(priority_percentile=DEFAULTS.priority_percentile)
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument("--rows", type=int, default=20, help="rows to show")
    connection = argparse.ArgumentParser(add_help=False)
    connection.add_argument("--url", help="JDBC URL; default: CLAIMS_DB_URL")
    connection.add_argument("--user", help="default: CLAIMS_DB_USER")

    def add_command(
        name: str, func: Callable, *paths: str, parents=()
    ) -> argparse.ArgumentParser:
        doc = func.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(run=func)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    add_command("inspect", _inspect_sources, "folder", parents=[display])
    load = add_command("ingest", _ingest, "folder", "warehouse")
    load.add_argument("--audit", action="store_true", help="account for every line")
    database = add_command(
        "load-database", _load_database, "folder", parents=[connection]
    )
    database.add_argument("--table", default="claims_raw")
    screen = add_command("screen", _screen, "warehouse", parents=[settings])
    screen.add_argument(
        "--raw", help="a Parquet table; default: the warehouse's claims_raw"
    )
    screen.add_argument("--last-stage", choices=STAGE_NAMES, default=STAGE_NAMES[-1])
    add_command(
        "screen-files", _screen_files, "folder", "warehouse", parents=[settings]
    )
    merge = add_command("merge-feed", _merge_feed, "feed", "warehouse")
    merge.add_argument(
        "--fold", action="store_true", help="rewrite the table with all corrections"
    )
    add_command(
        "cycle",
        _run_incremental_pipeline,
        "folder",
        "feed",
        "warehouse",
        parents=[settings],
    )
    add_command("add-months", _add_months, "claims", "warehouse")
    add_command("dashboard", _publish_dashboard, "warehouse")
    export = add_command("export", _export_tables, "warehouse", parents=[connection])
    export.add_argument(
        "tables", nargs="*", default=list(STAGE_TABLES), help="default: all stages"
    )
    add_command("freeze", _snapshot_baselines, "warehouse", parents=[settings])
    stream = add_command("stream", _run_stream, "folder", "warehouse")
    stream.add_argument("table", choices=_STREAMING_JOBS)
    stream.add_argument("--reviews", help="the folder where verdicts land")
    stream.add_argument(
        "--every", help="such as '1 minute'; default: stop when up to date"
    )
    query = add_command("query", _run_query, "data_dir", parents=[display])
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'describe'"
    )
    query.add_argument("--save", help="a new Parquet folder for the result")
    query.add_argument(
        "--warehouse", help="where to keep the tables or models that it builds"
    )
    describe = add_command("describe", _describe)
    describe.add_argument(
        "name",
        nargs="?",
        choices=[*discover_queries(), *_STREAMING_JOBS],
        metavar="name",
    )
    return parser
