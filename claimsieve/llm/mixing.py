"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size token
blocks. The training order is a sequence of *slots*. Slot k is assigned to the source whose
cumulative target range contains frac(k * golden ratio), so any contiguous range of slots
approximates the target mixture. A source's n-th slot holds its n-th block. Only built-in Spark
functions are used, and no source has to be processed by a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from claimsieve.llm.columns import (
    integer_divide,
    row_key,
    unique_column_name,
    with_duplicate_index,
    word_count,
)
from claimsieve.operators.ordered import scan, sum_preceding
from claimsieve.operators.scratch import snapshot_with_metrics, snapshot
from claimsieve.operators.skew import attach

_GOLDEN_FRACTION = Decimal("0.6180339887498948482046")
_HASH_BUCKETS = 2**62


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings: ``budget`` multiplies the corpus size; ``max_epochs`` caps each source."""

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """Result of ``mix_sources``. ``key`` and ``copy`` identify an input row in both DataFrames.

    ``documents`` holds each row's ``size``, ``source_size`` and source ``target``. ``pieces``
    defines the training order: each row places ``length`` tokens of a document, beginning at
    ``start``, at ``position`` in ``slot``. Only a source's last block can be partial. The few
    blocks that exceed their source's slot count are appended at the end.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's first slot and tokens sampled (``taken``), including repeats."""
        aggregations = F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        doc_totals = self.pieces.groupBy("key", "copy").agg(*aggregations)
        doc_usage = self.documents.join(doc_totals, ["key", "copy"], "left").fillna(
            {"taken": 0}
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def drawn_from(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` in training order, once per epoch that uses them.

        Assumes the mixture was sized by word count. The one document per source that crosses the
        target is truncated after its last sampled word.
        """
        key_col = unique_column_name(docs, "_key")
        sample_col = unique_column_name(docs, "_draw")
        sample_info = struct(
            F.min(struct("slot", "position")).alias("place"),
            when(F.sum("length") < F.max("size"), F.sum("length")).alias("cut_after"),
        )
        samples = self.pieces.groupBy("key", "copy", "epoch").agg(
            sample_info.alias(sample_col)
        )
        unique_docs = docs.withColumn(
            key_col, row_key("source", "text")
        ).dropDuplicates([key_col])
        sampled_docs = unique_docs.join(
            samples.select(col("key").alias(key_col), sample_col), key_col
        )

        n_words = col(sample_col)["cut_after"].cast("int")
        chunks = split("text", r"(?<=\S)(?=\s)", n_words + 1)
        truncated_text = when(
            n_words.isNotNull(), concat_ws("", F.slice(chunks, 1, n_words))
        )
        sampled_docs = sampled_docs.withColumn("text", coalesce(truncated_text, "text"))
        return sampled_docs.orderBy(col(sample_col)["place"]).drop(key_col, sample_col)


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` to sources round-robin, in ``source_no`` order."""
    return lit([float(weight) for weight in weights])[col("source_no") % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixtureConfig = MixtureConfig(),
    size: Column | None = None,
) -> Mixture:
    """Mix ``docs`` by ``source``. ``size`` is a document's token count (default: word count).

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the zero-based
    source index in code point order, nulls last. Any shortfall in a source is redistributed to the
    others by weight. Each source meets its target to the nearest token, regardless of input order.

    Null or blank texts have size 0 and are never sampled, nor are sources with a null or
    non-positive weight. Long texts span multiple blocks. Rows with null or duplicate ids, and
    duplicate rows, are treated as separate documents. Empty input produces an empty mixture.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    key = row_key("source", "text").alias("key")
    doc_sizes, corpus_metrics = snapshot_with_metrics(
        docs.select(key, "doc_id", "source", size.alias("size"))
    )
    sources, source_metrics = snapshot_with_metrics(
        _compute_quotas(doc_sizes, weight, config), tokens=F.sum("quota")
    )
    indexed_docs = with_duplicate_index(doc_sizes, ["key"])
    documents = snapshot(attach(indexed_docs, sources, ["source"], null_safe=True))

    n_tokens = source_metrics["tokens"] or 0
    n_sources = source_metrics["n_rows"]
    n_slots = -(-n_tokens // config.block_tokens)
    slots = _schedule_slots(sources, n_sources, n_tokens, n_slots)
    blocks = _blocks(documents, corpus_metrics["n_rows"], config)
    pieces = blocks.join(slots, ["source_no", "block"], "left")
    overflow_slot = n_slots + col("block") * n_sources + col("source_no")
    return Mixture(
        documents, pieces.withColumn("slot", coalesce("slot", overflow_slot))
    )


def _compute_quotas(
    doc_sizes: DataFrame, weight: Column, config: MixtureConfig
) -> DataFrame:
    """Compute each source's ``target``, rounded ``quota`` and cumulative ``quota_before``."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _cumulative_source_sums(sources, source_no=lit(1))
    sources, corpus_metrics = snapshot_with_metrics(
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0))),
        tokens=F.sum("source_size"),
    )
    cap = config.max_epochs * col("source_size")
    tokens_per_weight = _solve_tokens_per_weight(
        sources, cap, config.budget * (corpus_metrics["tokens"] or 0)
    )
    sources = sources.withColumn(
        "target", least(tokens_per_weight * col("weight"), cap.cast("double"))
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    return _cumulative_source_sums(sources, quota_before=col("quota"))


def _cumulative_source_sums(sources: DataFrame, **value_exprs: Column) -> DataFrame:
    prefix_sums = {name: sum_preceding(value) for name, value in value_exprs.items()}
    single_group = sources.withColumn("corpus", lit(0))
    return scan(
        single_group, ["corpus"], [asc_nulls_last("source")], **prefix_sums
    ).drop("corpus")


def _solve_tokens_per_weight(sources: DataFrame, cap: Column, n_tokens: float) -> float:
    """Find the tokens per unit weight at which capped sources total ``n_tokens`` (water-filling)."""
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * col("weight")
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (n_tokens - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return tokens_per_weight
        tokens_per_weight = (n_tokens - capped_tokens) / uncapped_weight


def _schedule_slots(
    sources: DataFrame, n_sources: int, n_tokens: int, n_slots: int
) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, its rank among that source's slots.

    Points and quota ranges are binned, which turns the range join into an equi-join.
    """
    slots_per_bucket = isqrt(n_slots) + 1
    bin_size = n_tokens // max(n_sources, slots_per_bucket) + 1
    first_token = col("quota_before")
    last_token = col("quota_before") + col("quota") - 1
    bins = sequence(
        integer_divide(first_token, bin_size), integer_divide(last_token, bin_size)
    )
    source_bins = sources.filter(col("quota") > 0).withColumn("cell", explode(bins))

    fraction = ((col("slot") + 1).cast("decimal(15,0)") * lit(_GOLDEN_FRACTION)) % 1
    points = sources.sparkSession.range(n_slots).toDF("slot")
    points = points.withColumn("point", floor(fraction.cast("double") * n_tokens))
    points = points.withColumn("cell", integer_divide(col("point"), bin_size))
    slots = points.join(source_bins, "cell").filter(
        col("point").between(first_token, last_token)
    )
    slots = slots.select(
        "slot", "source_no", integer_divide(col("slot"), slots_per_bucket).alias("lane")
    )
    return _with_exclusive_prefix_sum(slots, ["slot"], lit(1), "block")


def _blocks(documents: DataFrame, n_docs: int, config: MixtureConfig) -> DataFrame:
    """Split each source's shuffled token stream into blocks, with one row per document piece."""
    size = col("size")
    offset = col("offset")
    block_tokens = config.block_tokens
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    shuffle_key = pmod(
        xxhash64("key", "copy", "epoch", lit(config.seed)), lit(_HASH_BUCKETS)
    )
    n_buckets = isqrt(n_docs) + 1
    doc_epochs = (
        documents.filter((size > 0) & (col("quota") > 0))
        .select("key", "copy", "doc_id", "size", "source_no", "quota", explode(epochs))
        .withColumnRenamed("col", "epoch")
        .withColumn(
            "lane",
            col("epoch") * n_buckets
            + integer_divide(shuffle_key, _HASH_BUCKETS // n_buckets + 1),
        )
    )
    stream = _with_exclusive_prefix_sum(
        doc_epochs, [shuffle_key, "key", "copy"], size, "offset"
    )

    doc_end = least(offset + size, col("quota"))
    blocks = sequence(
        integer_divide(offset, block_tokens), integer_divide(doc_end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    piece_start = greatest(offset, block_start)
    pieces = stream.filter(offset < col("quota")).withColumn("block", explode(blocks))
    return pieces.select(
        *("key", "copy", "doc_id", "size", "epoch", "source_no", "block"),
        (piece_start - block_start).alias("position"),
        (piece_start - offset).alias("start"),
        (least(doc_end, block_start + block_tokens) - piece_start).alias("length"),
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Sum ``value`` over each source's preceding rows, ordered by ``lane`` and then ``order_by``.

    ``lane`` is a bucket id. There are about as many buckets as rows per bucket, so both windows
    have partitions of roughly sqrt(n) rows for a source with n rows.
    """
    df = df.withColumn("value", value)

    def exclusive_sum(window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("value").over(preceding_rows), lit(0))

    bucket_totals = df.groupBy("source_no", "lane").agg(F.sum("value").alias("value"))
    bucket_offset = exclusive_sum(
        Window.partitionBy("source_no").orderBy("lane")
    ).alias("carried")
    joined = df.join(
        bucket_totals.select("source_no", "lane", bucket_offset), ["source_no", "lane"]
    )
    local_sum = exclusive_sum(
        Window.partitionBy("source_no", "lane").orderBy(*order_by)
    )
    return joined.withColumn(output_col, col("carried") + local_sum).drop(
        "lane", "value", "carried"
    )
