"""A Spark session tuned for the jobs, which can also run on any caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Optimise skewed joins even if that adds a shuffle.
TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}

# These only take effect at application startup. The jobs run many short, similar queries, so
# increase codegen cache reuse and disable call-site capture for column expressions.
STARTUP_CONFIG = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. ``options`` and the cluster configuration override ``TUNING_CONFIG``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**STARTUP_CONFIG, **(options or {})}.items()))
    )
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in TUNING_CONFIG.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
