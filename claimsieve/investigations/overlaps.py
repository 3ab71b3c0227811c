"""Detect overlapping claims per patient and diagnosis with a sweep line instead of a self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    struct,
    when,
)

from claimsieve.functions.money import total_paid
from claimsieve.functions.rows import explode_cases
from claimsieve.operators.ordered import (
    ScanFunction,
    max_preceding,
    min_preceding,
    lead_row,
    lag_row,
    sum_preceding,
    with_scans,
)
from claimsieve.schemas import CLAIM, FROM_DATE, PROCEDURE, PROVIDER, THRU_DATE
from claimsieve.screening.rules import CASE_KEY, overlaps_previous, with_previous_claim

# Columns that identify a claim's case and service period.
PERIOD_COLUMNS = (*CASE_KEY, FROM_DATE, THRU_DATE)
_CHRONOLOGICAL_ORDER = (FROM_DATE, THRU_DATE, CLAIM)


def explain_overlap_flags(claims: DataFrame) -> DataFrame:
    """Return each claim that violates the overlap rule with the preceding claim it overlaps."""
    previous = col("previous")
    match_cols = {"same_provider": PROVIDER, "same_procedure": PROCEDURE}
    flagged = with_previous_claim(claims, CLAIM, *match_cols.values()).filter(
        overlaps_previous()
    )
    return flagged.select(
        CLAIM,
        FROM_DATE,
        previous[CLAIM].alias("prev_clm_id"),
        previous[THRU_DATE].alias("prev_thru"),
        datediff(previous[THRU_DATE], FROM_DATE).alias("days_before_end"),
        *(
            (col(column) == previous[column]).alias(name)
            for name, column in match_cols.items()
        ),
    ).fillna(False, list(match_cols))


def find_all_overlaps(claims: DataFrame) -> DataFrame:
    """Find claims that overlap any earlier claim in their case, flagging those the rule misses."""
    return with_scans(
        _filter_valid_periods(claims).select(CLAIM, *PERIOD_COLUMNS),
        CASE_KEY,
        _sweep_overlaps,
    )


def merge_episodes(claims: DataFrame) -> DataFrame:
    """Merge each case's directly or transitively overlapping claims into one row per episode."""
    return with_scans(_filter_valid_periods(claims), CASE_KEY, _sweep_episodes)


def _filter_valid_periods(claims: DataFrame) -> DataFrame:
    return claims.dropna(subset=CASE_KEY).filter(col(FROM_DATE) <= col(THRU_DATE))


def _sweep_overlaps(claims: DataFrame, walk: ScanFunction) -> DataFrame:
    """Count each claim's earlier overlaps with a forward scan followed by a backward scan.

    When the backward scan reaches a claim's start date, it has counted every end date on or after
    that date and the start date of every later claim. The difference counts the claim itself plus
    the earlier claims that overlap it. Claims with no overlaps do not affect this difference, so
    they are filtered out before the backward scan.
    """
    forward_scan = walk(
        claims,
        _CHRONOLOGICAL_ORDER,
        latest_thru=max_preceding(THRU_DATE),
        previous=lag_row(THRU_DATE),
        following=lead_row(FROM_DATE),
    )
    overlaps_earlier = col(FROM_DATE) <= col("latest_thru")
    overlaps_later = col("following")[FROM_DATE] <= col(THRU_DATE)
    overlapping = forward_scan.filter(overlaps_earlier | overlaps_later).drop(
        "following"
    )
    boundary_events = explode_cases(
        [{"day": col(THRU_DATE), "step": 1}, {"day": col(FROM_DATE), "step": -1}]
    )
    backward_scan = walk(
        overlapping.select("*", boundary_events),
        [desc(column) for column in ("day", "step", *_CHRONOLOGICAL_ORDER)],
        n_open=sum_preceding("step"),
        first_open=min_preceding(struct(*_CHRONOLOGICAL_ORDER)),
    )
    return backward_scan.filter((col("step") == -1) & (col("n_open") > 1)).select(
        CLAIM,
        (col("n_open") - 1).alias("n_overlaps"),
        col("first_open")[CLAIM].alias("first_clm_id"),
        "latest_thru",
        (~overlaps_previous()).alias("is_hidden"),
    )


def _sweep_episodes(claims: DataFrame, walk: ScanFunction) -> DataFrame:
    scanned = walk(claims, _CHRONOLOGICAL_ORDER, latest_thru=max_preceding(THRU_DATE))
    has_overlap = col(FROM_DATE) <= col("latest_thru")
    marked = scanned.withColumn(
        "opens_on", when(has_overlap, None).otherwise(col(FROM_DATE))
    )
    with_starts = walk(
        marked, _CHRONOLOGICAL_ORDER, last_opened=max_preceding("opens_on")
    )
    episode_start = coalesce("opens_on", "last_opened").alias("episode_start")
    return with_starts.groupBy(*CASE_KEY, episode_start).agg(
        F.max(THRU_DATE).alias("episode_end"),
        count("*").alias("claims"),
        count_distinct(PROVIDER).alias("providers"),
        total_paid().alias("total_paid"),
    )
