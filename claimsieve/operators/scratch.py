"""Intermediate tables in the cluster's shared checkpoint folder.

A snapshot truncates lineage, survives executor loss, supports column pruning and has a known size,
which is used to choose between broadcast and shuffle joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from claimsieve.operators.sizes import (
    ROW_COUNT_OPTION,
    has_bounded_size,
    is_shuffle_free,
    is_small,
)
from claimsieve.sources.files import Location, TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete snapshots created in the block on exit, so long-running jobs do not leak storage."""
    folder = TemporaryFolder(_get_application_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` and return a DataFrame that reads the stored result."""
    return snapshot_with_metrics(rows)[0]


def snapshot_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return a snapshot along with ``n_rows`` and other metrics collected during the write."""
    return store(rows, scratch_path(rows.sparkSession, "snapshot"), **measures)


def store(
    rows: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``snapshot_with_metrics``, but write to ``path``, which must not exist yet."""
    spark = rows.sparkSession
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in measures.items())
    rows.observe(observation, count("*").alias("n_rows"), *metric_cols).write.parquet(
        path
    )
    metrics = observation.get
    reader = spark.read.schema(rows.schema).option(ROW_COUNT_OPTION, metrics["n_rows"])
    return reader.parquet(path), metrics


def materialise_if_needed(rows: DataFrame) -> DataFrame:
    """Return a DataFrame that is cheap to read more than once.

    This is ``rows`` itself if it is small or needs no shuffle, and a snapshot otherwise.
    """
    return rows if is_small(rows) or is_shuffle_free(rows) else snapshot(rows)


def ensure_bounded_size(rows: DataFrame) -> DataFrame:
    """Like ``materialise_if_needed``, but also ensure the size can be checked before a broadcast."""
    return materialise_if_needed(rows) if has_bounded_size(rows) else snapshot(rows)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(Location(spark, shared_folder))
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
