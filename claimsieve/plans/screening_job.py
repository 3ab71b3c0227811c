"""Run the screening pipeline as a restartable job, from a raw table or delivered files."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit, xxhash64

from claimsieve.errors import DataQualityError, MissingInputError
from claimsieve.functions.scaling import or_zero
from claimsieve.operators.scratch import scratch_scope
from claimsieve.operators.skew import attach
from claimsieve.plans.ingest import load_deliveries, report_layouts
from claimsieve.plans.stages import STAGE_TABLES, StageBuilder
from claimsieve.schemas import (
    CLAIM,
    CLAIMS_RAW,
    PAYMENT,
    PROVIDER,
    SCORE,
    require_schema,
)
from claimsieve.screening.rules import with_flags
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.deliveries import open_deliveries
from claimsieve.sources.raw_table import RawTable
from claimsieve.sources.versioned import Version
from claimsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A warehouse raw table, or one or more paths to a plain Parquet table.
RawInput = RawTable | str | Sequence[str]


class Stage(NamedTuple):
    """A pipeline stage, with its output table and the SQL expression summed as a control total."""

    name: str
    table: str
    build: Callable[[StageBuilder], Version]
    control: str


STAGES = (
    Stage("claims_clean", "claims_clean", StageBuilder.clean, PAYMENT),
    Stage("rule_flags", "rule_flags", StageBuilder.flag, "rule_count"),
    Stage("provider_risk", "provider_risk", StageBuilder.rate_providers, "risk_score"),
    Stage("claims_scored", "claims_scored", StageBuilder.score, SCORE),
    Stage(
        "priority_calibrated",
        "claims_scored",
        StageBuilder.calibrate,
        "CAST(is_priority AS INT)",
    ),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


class StageReport(NamedTuple):
    """A stage's row count, and whether its output was reused from an earlier attempt."""

    stage: str
    was_reused: bool
    n_rows: int


def run_screening(
    spark: SparkSession,
    source: RawInput,
    output_dir: str,
    settings: Settings = DEFAULTS,
    last_stage: str = STAGE_NAMES[-1],
) -> list[StageReport]:
    """Screen the raw table ``source`` and publish the stages through ``last_stage``.

    Each published table is tagged with a fingerprint of the input files and settings. A restart
    skips the leading stages with a matching fingerprint and builds the rest, so any change to the
    input or settings triggers a full rebuild.
    """
    raw = _read_validated(spark, source)
    base_df = source.read(source.published()) if isinstance(source, RawTable) else None
    warehouse = Warehouse(spark, output_dir)
    for name, schema in STAGE_TABLES.items():
        warehouse[name].create_if_missing(schema)

    run_id = _compute_fingerprint(spark, source, settings)
    n_finished = _count_finished_stages(warehouse, run_id)
    reports = []
    with scratch_scope(spark):
        builder = StageBuilder(raw, warehouse, settings, base_df)
        for index, stage in enumerate(STAGES[: STAGE_NAMES.index(last_stage) + 1]):
            table = warehouse[stage.table]
            if index >= n_finished:
                with scratch_scope(spark):
                    staged = stage.build(builder)
                table.publish(staged, _stage_tag(run_id, stage))
            reports.append(
                StageReport(stage.name, index < n_finished, table.published().n_rows)
            )
            log.info("Stage %s: reused=%s, %d rows", *reports[-1])
    return reports


def get_finished_stages(
    warehouse: Warehouse, source: RawInput, settings: Settings = DEFAULTS
) -> tuple[str, ...]:
    """Return the names of the stages already published for this exact input and settings."""
    run_id = _compute_fingerprint(warehouse.spark, source, settings)
    return STAGE_NAMES[: _count_finished_stages(warehouse, run_id)]


def require_single_completed_run(warehouse: Warehouse) -> None:
    """Raise unless all stage tables come from the same completed run."""
    run_id = (warehouse[STAGES[0].table].published().tag or "").partition(":")[2]
    n_finished = _count_finished_stages(warehouse, run_id)
    if n_finished < len(STAGES):
        raise DataQualityError(
            f"The last screening stopped before {STAGE_NAMES[n_finished]}"
        )


def screen_folder(
    spark: SparkSession, input_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> list[StageReport]:
    """Load a directory's CSV files as the raw table, keeping source file names, and screen it."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark), open_deliveries(spark, input_dir) as deliveries:
        report_layouts(deliveries, warehouse)
        load_report = load_deliveries(deliveries, warehouse, keep_file_name=True)
    stage_reports = run_screening(spark, warehouse.raw, output_dir, settings)
    return [StageReport("claims_raw", False, load_report.n_loaded), *stage_reports]


def read_published_claims(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Join the published stage tables into the claim-level DataFrame that reports expect.

    The result has the requested ``claims_clean`` columns (all by default), the rule flags, the
    provider's ``risk_score``, the anomaly score and ``is_priority``.
    """
    require_single_completed_run(warehouse)
    claims = warehouse["claims_clean"].read()
    if columns:
        claims = claims.select(*dict.fromkeys([CLAIM, PROVIDER, *columns]))
    risk = warehouse["provider_risk"].read().select(PROVIDER, "risk_score")
    flagged = with_flags(
        attach(claims, risk, [PROVIDER]), warehouse["rule_flags"].read()
    )
    return flagged.join(warehouse["claims_scored"].read().drop("rule_count"), CLAIM)


def scores_by_file(warehouse: Warehouse) -> DataFrame:
    """Return the claim scores from ``screen_folder``, each with its source file name."""
    raw = warehouse.raw.read().select(CLAIM, "file_name", PROVIDER, PAYMENT)
    scored = (
        warehouse["claims_scored"]
        .read()
        .select(CLAIM, "rule_count", SCORE, "is_priority")
    )
    return attach(raw, scored, [CLAIM], "inner")


def compute_control_totals(
    warehouse: Warehouse, reports: Sequence[StageReport]
) -> DataFrame:
    """Return the reuse flag, stored row count and control total for each reported stage."""
    reused = {report.stage: report.was_reused for report in reports}

    def summarise(stage: Stage) -> DataFrame:
        stage_df = warehouse[stage.table].read()
        return stage_df.agg(
            lit(stage.name).alias("stage"),
            lit(reused[stage.name]).alias("was_reused"),
            count("*").alias("n_rows"),
            or_zero(F.sum(expr(stage.control))).cast("double").alias("control_total"),
        )

    return reduce(
        DataFrame.union, (summarise(stage) for stage in STAGES if stage.name in reused)
    )


def _to_paths(source: RawInput) -> list[str]:
    if isinstance(source, RawTable):
        return source.input_paths()
    return [source] if isinstance(source, str) else list(source)


def _read_validated(spark: SparkSession, source: RawInput) -> DataFrame:
    try:
        raw = (
            source.read()
            if isinstance(source, RawTable)
            else spark.read.parquet(*_to_paths(source))
        )
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingInputError(
            f"No raw claims table found: {error.getMessage()}"
        ) from error
    return require_schema(raw, CLAIMS_RAW, "The raw claims table")


def _compute_fingerprint(
    spark: SparkSession, source: RawInput, settings: Settings
) -> str:
    """Hash the settings and each input file's path, size and modification time."""
    files = spark.read.load(_to_paths(source), "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    file_summary = files.agg(count("*"), bit_xor(file_hash)).first()
    return hashlib.sha256(f"{tuple(file_summary)} {settings}".encode()).hexdigest()


def _stage_tag(run_id: str, stage: Stage) -> str:
    return f"{stage.name}:{run_id}"


def _count_finished_stages(warehouse: Warehouse, run_id: str) -> int:
    """Count leading stages whose table was published for this run, by that stage or a later one."""
    for index, stage in enumerate(STAGES):
        valid_tags = {_stage_tag(run_id, candidate) for candidate in STAGES[index:]}
        version = warehouse[stage.table].current()
        if version is None or version.tag not in valid_tags:
            return index
    return len(STAGES)
