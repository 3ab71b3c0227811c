"""Queries that apply the corpus operators to a data directory's tables with standard settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from claimsieve.llm.columns import null_to_empty, word_count
from claimsieve.llm.cotraining import score_quality
from claimsieve.llm.examples import is_held_out
from claimsieve.llm.extraction import extract_main_text
from claimsieve.llm.jaccard import cluster_near_duplicates
from claimsieve.llm.mixing import mix_sources, round_robin_weights
from claimsieve.llm.packing import pack_sequences
from claimsieve.llm.quality_rules import apply_quality_rules
from claimsieve.llm.tables import read_documents, read_pages, read_training_labels
from claimsieve.llm.token_counts import (
    max_chars_within_budget,
    load_tokenizer,
    total_tokens,
    with_prefix_counts,
)
from claimsieve.llm.toxicity import fit_toxicity, score_toxicity
from claimsieve.llm.warc_reader import read_archives
from claimsieve.llm.warc_writer import write_archives
from claimsieve.operators.scratch import scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_LIMIT = 512


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, ads, comments and other boilerplate."""
    return extract_main_text(read_pages(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively at 85% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir), width=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and boilerplate counts and whether it passes the rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return apply_quality_rules(docs).drop("source", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the 20% holdout labels."""
    scores = score_quality(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return scores.withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of toxicity, training without the 20% holdout labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents by word count, keeping identical texts in separate training sequences."""
    return pack_sequences(
        read_documents(spark, data_dir), word_count("text"), null_to_empty("text")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the limit and how many code points fit.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the local directory ``$TOKENIZER_DIR``.
    """
    if tokenizer_path is None:
        tokenizer_path = (
            f"file:{Path(os.environ['TOKENIZER_DIR'], 'byte_bpe_50k.json').resolve()}"
        )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_prefix_counts(docs, load_tokenizer(spark, tokenizer_path)).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        max_chars_within_budget(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``folder`` (default: a scratch path) and return record metadata."""
    folder = folder or scratch_path(spark, "archives")
    write_archives(read_pages(spark, data_dir), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mixture and its source's target."""
    return mix_sources(
        read_documents(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS)
    ).usage()
