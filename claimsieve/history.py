"""Load historical claims and their screening results from a data directory.

If the directory is a warehouse whose stages were built from its current raw table with the default
settings, the stage tables are reused instead of recomputed. The results are the same.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsieve.plans.screening_job import get_finished_stages
from claimsieve.schemas import CLAIM
from claimsieve.screening.features import FEATURES, select_claim_features
from claimsieve.screening.run import ResumedScreening, Screening
from claimsieve.sources.tables import locate_table, read_raw
from claimsieve.sources.warehouse import Warehouse


def read_claims(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read unscreened claims, selecting the claim ID and the given feature or raw columns."""
    warehouse = Warehouse(spark, data_dir)
    if _can_reuse_stage(warehouse, "claims_clean", columns):
        return warehouse["claims_clean"].read().select(CLAIM, *columns)
    return select_claim_features(read_raw(spark, data_dir), *columns)


def screen_history(spark: SparkSession, data_dir: str, *carry: str) -> Screening:
    """Screen historical claims, passing through only the ``carry`` columns."""
    warehouse = Warehouse(spark, data_dir)
    if _can_reuse_stage(warehouse, "rule_flags", carry):
        clean = warehouse["claims_clean"].read()
        flags = warehouse["rule_flags"].read()
        return ResumedScreening(clean, flags, carry=carry)
    return Screening(read_raw(spark, data_dir), carry=carry)


def _can_reuse_stage(warehouse: Warehouse, stage: str, columns: Sequence[str]) -> bool:
    if warehouse[stage].current() is None or not set(columns) <= set(FEATURES):
        return False
    raw = locate_table(warehouse.spark, warehouse.location.path, "claims_raw")
    return stage in get_finished_stages(warehouse, raw)
