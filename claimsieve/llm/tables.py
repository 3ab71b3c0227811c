"""Readers for the corpus tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.llm.examples import is_held_out


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic`` (0, 1 or null)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_labels(spark, data_dir).filter(~is_held_out())
