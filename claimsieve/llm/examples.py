"""Bounded sampling of training examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from claimsieve.llm.columns import deduplicate_by_keys
from claimsieve.operators.scratch import snapshot

_HASH_BUCKETS = 2**40


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, used only to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, using a hash of ``doc_id``."""
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(_HASH_BUCKETS))
    fraction = min(1.0, (1.2 * limit + 50) / max(df.count(), 1))
    return (
        df.filter(hash_bucket < fraction * _HASH_BUCKETS)
        .orderBy(hash_bucket, "doc_id")
        .limit(limit)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled documents, with ``label_column`` as a 0/1 ``label``.

    Null labels are ignored, and the maximum is used when an id has multiple labels. The result is
    deduplicated by ``doc_id`` and materialised, so ``docs`` is read only once.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_column).cast("int") > 0).cast("int").alias("label")
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    labelled = docs.join(
        broadcast(snapshot(bounded_sample(doc_labels, limit))), "doc_id"
    )
    return snapshot(deduplicate_by_keys(labelled, col("doc_id")))
