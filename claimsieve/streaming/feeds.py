"""Streaming Parquet file sources for claim messages and review verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from claimsieve.schemas import CLAIM_FEED, CLAIM_REVIEWS

# Limits the micro-batch size when processing a backlog.
BATCH_BYTES = 64 * 2**30


def read_feed_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the stream of messages that submit, replace or void claims."""
    return (
        build_file_stream_reader(spark, batch_bytes).schema(CLAIM_FEED).parquet(folder)
    )


def read_reviews_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the stream of manual review verdicts."""
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(CLAIM_REVIEWS)
        .parquet(folder)
    )


def submissions(feed_df: DataFrame) -> DataFrame:
    """Return the messages that submit or replace a claim, excluding voids."""
    return feed_df.filter(~col("is_void"))


def build_file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age.

    Moved files keep their modification time, and by default Spark ignores files over a week old.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", recursiveFileLookup=True
    )
