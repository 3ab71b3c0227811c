"""DataFrame size and cost checks that use the logical plan and source statistics, running no jobs."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Reader option that records how many rows were written; Spark itself only knows the size in bytes.
ROW_COUNT_OPTION = "claimsieveRowCount"
SMALL_BYTES_SETTING = "spark.claimsieve.smallBytes"

_MAX_BROADCAST_ROWS = 5_000_000
_DEFAULT_SMALL_BYTES = str(8 * 2**20)
_SMALL_ROWS = 250_000
_SHUFFLE_FREE_NODES = {"LogicalRelation", "Project", "Filter", "Generate", "Union"}
_NON_EXPANDING_NODES = {
    "Project",
    "Filter",
    "Aggregate",
    "Window",
    "Deduplicate",
    "Sort",
    "Union",
}


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is guaranteed to be within the session's broadcast threshold.

    The source files provide an upper bound, so no estimate is used. DataFrames that join or explode
    rows, and sources of unknown size, have no such bound until they are materialised.
    """
    sources = _find_source_relations(_get_analyzed_plan(df))
    limits = _broadcast_threshold(df), _MAX_BROADCAST_ROWS
    return sources is not None and _within_size_limits(sources, *limits)


def has_bounded_size(df: DataFrame) -> bool:
    """Check whether the row count of ``df`` is bounded by that of its source tables."""
    return _find_source_relations(_get_analyzed_plan(df)) is not None


def has_at_most_rows(df: DataFrame, n_rows: int) -> bool:
    """Check whether recorded snapshot row counts prove that ``df`` has at most ``n_rows`` rows."""
    counts = [
        _get_recorded_row_count(source)
        for source in _find_source_relations(_get_analyzed_plan(df)) or ()
    ]
    return bool(counts) and None not in counts and sum(counts) <= n_rows


def is_small(df: DataFrame) -> bool:
    """Check whether the source tables of ``df`` are too small for skew to cause straggler tasks."""
    small_bytes = int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, _DEFAULT_SMALL_BYTES)
    )
    leaves = _get_analyzed_plan(df).collectLeaves()
    max_bytes = min(_broadcast_threshold(df), small_bytes)
    return all(
        _within_size_limits([leaf], max_bytes, _SMALL_ROWS)
        for leaf in _seq_to_list(leaves)
    )


def is_shuffle_free(df: DataFrame) -> bool:
    """Check whether ``df`` needs only file scans, narrow transformations and broadcast joins."""
    return _has_no_shuffle(_get_analyzed_plan(df))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_analyzed_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().analyzed()


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(i) for i in range(sequence.size())]


def _find_source_relations(plan: JavaObject) -> list[JavaObject] | None:
    """Return the relations that supply a plan's rows, or None if it can increase the row count."""
    node_name = plan.nodeName()
    children = _seq_to_list(plan.children())
    if not children:
        return [plan]
    if node_name == "Join" and plan.joinType().sql() in ("LEFT SEMI", "LEFT ANTI"):
        return _find_source_relations(children[0])
    child_sources = (
        [_find_source_relations(child) for child in children]
        if node_name in _NON_EXPANDING_NODES
        else [None]
    )
    return (
        None
        if None in child_sources
        else [source for sources in child_sources for source in sources]
    )


def _within_size_limits(
    sources: list[JavaObject], max_bytes: int, max_rows: int
) -> bool:
    n_bytes = sum(source.stats().sizeInBytes() for source in sources)
    return (
        n_bytes <= max_bytes
        and sum(_get_recorded_row_count(source) or 0 for source in sources) <= max_rows
    )


def _get_recorded_row_count(source: JavaObject) -> int | None:
    if (
        source.nodeName() != "LogicalRelation"
        or source.relation().toString() != "parquet"
    ):
        return None
    row_count = source.relation().options().get(ROW_COUNT_OPTION)
    return int(row_count.get()) if row_count.isDefined() else None


def _has_no_shuffle(plan: JavaObject) -> bool:
    node_name = plan.nodeName()
    if node_name == "Join" and plan.right().nodeName() == "ResolvedHint":
        return _has_no_shuffle(plan.left())
    return node_name in _SHUFFLE_FREE_NODES and all(
        map(_has_no_shuffle, _seq_to_list(plan.children()))
    )
