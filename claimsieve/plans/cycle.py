"""The recurring job: append new deliveries to the history, merge the feed and screen all claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from claimsieve.errors import MissingInputError
from claimsieve.functions.rows import create_literal_df
from claimsieve.operators.scratch import scratch_scope
from claimsieve.operators.skew import Groups, WideGroups
from claimsieve.plans.corrections import merge_feed
from claimsieve.plans.ingest import append_deliveries
from claimsieve.plans.screening_job import (
    StageReport,
    require_single_completed_run,
    run_screening,
)
from claimsieve.schemas import CLAIM, PAYMENT, PROVIDER, SCORE
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.deliveries import open_files
from claimsieve.sources.files import Location
from claimsieve.sources.folders import SourceFolder, list_sources
from claimsieve.sources.versioned import Table
from claimsieve.sources.warehouse import Warehouse

_WRITER = "cycle"


def run_cycle(
    warehouse: Warehouse, folder: str, feed_df: DataFrame, settings: Settings = DEFAULTS
) -> list[StageReport]:
    """Update the warehouse's raw table and all stages from a source folder and a feed.

    The job is idempotent and can be restarted at any point: already processed files and messages
    have no effect. A feed message also takes precedence over file rows delivered after it.
    """
    location = Location(warehouse.spark, folder)
    if not location.exists():
        raise MissingInputError(f"There is no folder {folder}")
    with scratch_scope(warehouse.spark):
        _load_new_files(list_sources(location), warehouse)
    merge_feed(feed_df, warehouse)
    return run_screening(
        warehouse.spark, warehouse.raw, warehouse.location.path, settings
    )


def scores_by_origin(warehouse: Warehouse) -> DataFrame:
    """Return each screened claim with its origin: ``history``, ``file`` or ``feed``."""
    require_single_completed_run(warehouse)
    empty_lineage_df = create_literal_df(
        warehouse.spark, [], "file_name string, msg_id long"
    )
    raw_df = warehouse.raw.read().unionByName(
        empty_lineage_df, allowMissingColumns=True
    )
    origin = (
        when(col("msg_id").isNotNull(), "feed")
        .when(col("file_name").isNotNull(), "file")
        .otherwise("history")
    )
    claims_df = raw_df.select(
        CLAIM, origin.alias("origin"), "file_name", "msg_id", PROVIDER, PAYMENT
    )
    scored_df = (
        warehouse["claims_scored"]
        .read()
        .select(CLAIM, "rule_count", SCORE, "is_priority")
    )
    # Corrections add at most one row per id, so the loaded rows are enough to detect hot keys.
    loaded_ids = Groups(
        warehouse.raw.read(warehouse.raw.published()).select(CLAIM), [CLAIM]
    )
    return WideGroups(claims_df, loaded_ids).attach(scored_df, "inner")


def _load_new_files(sources: SourceFolder, warehouse: Warehouse) -> None:
    """Load new files, recording them in ``loaded_files`` first so an interrupted load can resume."""
    raw_table = warehouse.raw
    manifest = warehouse.raw.companion("loaded_files")
    file_name_rows = zip(sources.of_format("csv"))
    new_files_df = create_literal_df(
        warehouse.spark, file_name_rows, "file_name string"
    )
    batch_id = 0
    if (version := manifest.current()) is not None:
        _load_batch(manifest, version.marks[_WRITER], sources, warehouse)
        new_files_df = new_files_df.join(manifest.read(), "file_name", "anti")
        batch_id = version.marks[_WRITER] + 1
    entries_df = new_files_df.withColumn("batch_id", lit(batch_id))

    existing_df = raw_table.read(raw_table.published())
    if "file_name" in existing_df.columns:
        # Files already loaded by another job are recorded with a null batch id.
        loaded_files_df = existing_df.select("file_name").distinct()
        entries_df = entries_df.join(loaded_files_df, "file_name", "anti").unionByName(
            new_files_df.join(loaded_files_df, "file_name", "semi"),
            allowMissingColumns=True,
        )
    if (staged := manifest.stage(entries_df)).n_rows:
        manifest.extend(staged, **{_WRITER: batch_id})
        _load_batch(manifest, batch_id, sources, warehouse)


def _load_batch(
    manifest: Table, batch_id: int, sources: SourceFolder, warehouse: Warehouse
) -> None:
    if warehouse.raw.holds(_WRITER, batch_id):
        return
    entries = manifest.read().filter(col("batch_id") == batch_id).collect()
    if file_names := [entry.file_name for entry in entries]:
        with open_files(sources, file_names) as deliveries:
            append_deliveries(deliveries, warehouse, _WRITER, batch_id)
