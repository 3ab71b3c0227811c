"""Pipeline that turns raw documents into packed training sequences in five materialized stages.

Each stage takes the Spark session, the previous stage's output and the data directory.
Every stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from claimsieve.llm.columns import null_to_empty, word_count
from claimsieve.llm.jaccard import drop_near_duplicates
from claimsieve.llm.mixing import mix_sources, round_robin_weights
from claimsieve.llm.packing import pack_sequences
from claimsieve.llm.quality_rules import apply_quality_rules
from claimsieve.llm.queries import SOURCE_WEIGHTS
from claimsieve.llm.tables import read_documents, read_training_labels
from claimsieve.llm.toxicity import fit_toxicity, score_toxicity
from claimsieve.operators.scratch import snapshot

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the clause-level model classifies as toxic. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return score_toxicity(docs, model).filter(col("predicted") == 0).select(COLUMNS)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop empty, short or repetitive documents."""
    return _recompute_n_chars(apply_quality_rules(docs).filter("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Rows with no words or a null ID are not clustered.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Drop texts with no words."""
    docs = docs.select(COLUMNS)
    return _recompute_n_chars(
        mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS)).drawn_from(docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, keeping copies of the same document apart."""
    return pack_sequences(docs, word_count("text"), cluster=col("doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", length(null_to_empty("text")).cast("long")
    ).select(COLUMNS)
