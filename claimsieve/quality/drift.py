"""Measure drift between new claims and the historical data used for baselines and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, struct

from claimsieve.functions.bands import age_band, payment_band, stay_band
from claimsieve.schemas import PAYMENT, PROCEDURE, STATE

# The claim columns whose distributions are compared.
DRIFT_COLUMNS = (PAYMENT, PROCEDURE, STATE, "age", "los_days", "coverage_mos")
# Additive smoothing keeps the index finite when a value appears in only one dataset.
_SMOOTHING = 0.5


def measure_drift(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) and its top contributing value.

    By convention, a PSI below 0.1 is stable and one above 0.25 calls for new baselines.
    High-cardinality features need many recent claims per value to keep sampling noise below these
    thresholds.
    """
    features = _binned_features()
    labelled_dfs = (
        claims.withColumns(features).select(
            *features, lit(is_recent).alias("is_recent")
        )
        for claims, is_recent in [(history, False), (recent, True)]
    )
    counts = (
        DataFrame.union(*labelled_dfs)
        .unpivot("is_recent", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if(~col("is_recent")).alias("then"),
            count_if("is_recent").alias("now"),
        )
    )
    shares = counts.withColumns(
        {count_col: _share(count_col) for count_col in ("then", "now")}
    )
    history_share = col("then")
    recent_share = col("now")
    psi_term = (recent_share - history_share) * log(recent_share / history_share)
    top_contributor = F.max(struct(psi_term, "value", history_share, recent_share))
    return shares.groupBy("feature").agg(
        count("*").alias("n_values"),
        F.sum(psi_term).alias("stability_index"),
        top_contributor["value"].alias("most_shifted_value"),
        top_contributor["then"].alias("history_share"),
        top_contributor["now"].alias("recent_share"),
    )


def _binned_features() -> dict[str, Column]:
    features = {
        "payment": payment_band(),
        "procedure": col(PROCEDURE),
        "state": col(STATE),
        "age": age_band(),
        "stay": stay_band(),
        "coverage": col("coverage_mos").cast("string"),
    }
    return {name: coalesce(expr, lit("(none)")) for name, expr in features.items()}


def _share(count_col: str) -> Column:
    """Return a value's smoothed share of its feature.

    Values are bins or codes, so the window partitions stay small.
    """
    smoothed = col(count_col) + _SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))
