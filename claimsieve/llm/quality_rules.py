"""Quality rules for repetition within a document and boilerplate across a host's documents.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimsieve.llm.columns import (
    evaluate_once,
    null_to_empty,
    row_key,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from claimsieve.operators.scratch import snapshot
from claimsieve.operators.skew import attach

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SHINGLE_SIZE = 5
# Near-duplicates exceed this shingle Jaccard similarity, estimated from bottom-k MinHash sketches.
_NEAR_DUPLICATE_THRESHOLD = 0.5
_SKETCH_SIZE = 64


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if its document frequency within a host exceeds both ``max_line_docs`` and
    ``max_line_share`` of the host's documents. The share-based threshold is capped at
    ``line_docs_ceiling``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 5
    max_line_share: float = 0.01
    min_remaining_share: float = 0.3
    line_docs_ceiling: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality flags, preserving every input row.

    Adds the ``text_statistics`` of the original text, ``n_removed_lines``, ``n_removed_words``,
    ``base_failed`` (too short or too repetitive) and ``kept``, which is also false if too little
    text remains. Identical texts count as one document, so exact duplicates never turn their own
    lines into boilerplate. Lines that are frequent only because of a near-duplicate group are
    retained in its most complete document and removed from the rest.

    Null hosts are grouped as one host. Ids may be null or duplicated. Null or blank texts are left
    unchanged and fail the rules. Texts are processed in full regardless of length.
    """
    key_col = unique_column_name(docs, "_key")
    boilerplate_col = unique_column_name(docs, "_removal")
    boilerplate = _find_boilerplate(docs, host_col, limits).toDF(
        key_col, boilerplate_col
    )
    docs_with_stats = with_struct_fields(
        docs.withColumn(key_col, row_key(host_col, "text")), text_statistics("text")
    )

    line_numbers = col(boilerplate_col)["line_nos"]
    n_words = col("n_words")
    n_removed = coalesce(col(boilerplate_col)["n_words"], lit(0))
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    min_remaining_words = greatest(
        lit(limits.min_words), limits.min_remaining_share * n_words
    )
    output_columns = {
        "text": when(line_numbers.isNull(), col("text")).otherwise(
            _remove_lines(line_numbers)
        ),
        "base_failed": base_failed,
        "kept": ~base_failed & (n_words - n_removed >= min_remaining_words),
        "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
        "n_removed_words": n_removed,
    }
    return (
        docs_with_stats.join(boilerplate, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, boilerplate_col)
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of word, symbol and repetition counts for ``text``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words covered by five-word shingles that
    occur more than once. Shingles are compared by 64-bit hash.
    """
    text = null_to_empty(text)
    lines = F.filter(split(text, "\n"), _has_word)

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": evaluate_once(
                _shingle_hashes(words), _count_repeated_shingle_words
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(split_words(text), compute_statistics)


def _find_boilerplate(
    docs: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return each affected row's key with a struct of boilerplate line numbers and word count."""
    exploded = docs.select(
        row_key(host_col, "text").alias("key"),
        xxhash64(host_col).alias("host"),
        _document_hash(host_col),
        split("text", "\n").alias("lines"),
    ).select("key", "host", "document", posexplode("lines").alias("line_no", "line"))
    line = col("line")
    normalised = exploded.filter(_has_word(line)).withColumn(
        "line", _normalise_line(line)
    )
    lines = snapshot(
        normalised.withColumns({"line": xxhash64(line), "n_words": size(line)})
    )

    host_counts = snapshot(
        lines.groupBy("host").agg(count_distinct("document").alias("host_docs"))
    )
    frequent_lines = _find_frequent_lines(lines, host_counts, limits)
    candidate_lines = snapshot(
        attach(lines, frequent_lines, ["host", "line"], "left_semi")
    )

    clustered_lines = attach(
        candidate_lines,
        _find_near_duplicates(docs, host_col, candidate_lines),
        ["document"],
    )
    canonical_lines = clustered_lines.withColumn(
        "document", coalesce("original", "document")
    )
    frequent_after_dedup = _find_frequent_lines(
        canonical_lines, host_counts, limits
    ).withColumn("is_common", lit(True))
    flagged_lines = attach(clustered_lines, frequent_after_dedup, ["host", "line"])
    boilerplate_lines = flagged_lines.filter(
        col("is_common") | col("original").isNotNull()
    )
    summary = struct(
        collect_list("line_no").alias("line_nos"), F.sum("n_words").alias("n_words")
    )
    return (
        boilerplate_lines.select("key", "line_no", "n_words")
        .distinct()
        .groupBy("key")
        .agg(summary)
    )


def _find_frequent_lines(
    lines: DataFrame, host_counts: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds the thresholds."""
    counts = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("line_docs")
    )
    counts = attach(
        counts.filter(col("line_docs") > limits.max_line_docs), host_counts, ["host"]
    )
    threshold = least(
        limits.max_line_share * col("host_docs"), lit(limits.line_docs_ceiling)
    )
    return counts.filter(col("line_docs") > threshold).select("host", "line")


def _find_near_duplicates(
    docs: DataFrame, host_col: str, candidate_lines: DataFrame
) -> DataFrame:
    """Map each near-duplicate ``document`` to its more complete representative, ``original``.

    Among documents sharing a candidate line, the representative is the one with the most words in
    ``candidate_lines``. The others are compared only with it, so the cost is linear in group size.
    """
    doc_lines = candidate_lines.select("host", "line", "document", "n_words").distinct()
    weights = doc_lines.groupBy("document").agg(F.sum("n_words").alias("weight"))
    ranked = doc_lines.join(weights, "document").withColumn(
        "rank", struct("weight", "document")
    )
    representatives = ranked.groupBy("host", "line").agg(F.max("rank").alias("rank"))
    with_representative = attach(
        doc_lines, representatives, ["host", "line"]
    ).withColumn("original", col("rank.document"))
    candidate_pairs = snapshot(
        with_representative.select("document", "original", "rank").distinct()
    )

    sketches = docs.select(
        _document_hash(host_col), _minhash_sketch(col("text")).alias("sketch")
    ).distinct()
    candidate_sketches = snapshot(candidate_pairs.join(sketches, "document"))
    is_representative = col("document") == col("original")
    representative_sketches = snapshot(
        candidate_sketches.filter(is_representative).select(
            "original", col("sketch").alias("to")
        )
    )
    sketch_pairs = attach(
        candidate_sketches.filter(~is_representative),
        representative_sketches,
        ["original"],
        "inner",
    )
    similar_pairs = sketch_pairs.filter(_are_sketches_similar(col("sketch"), col("to")))
    return similar_pairs.groupBy("document").agg(
        F.max("rank")["document"].alias("original")
    )


def _document_hash(host_col: str) -> Column:
    return xxhash64(host_col, "text").alias("document")


def _minhash_sketch(text: Column) -> Column:
    """Build a bottom-k MinHash sketch: the smallest shingle hashes, truncated to 32 bits."""
    bottom_k = F.slice(
        sort_array(array_distinct(_shingle_hashes(_normalise_line(text)))),
        1,
        _SKETCH_SIZE,
    )
    return transform(
        bottom_k, lambda shingle_hash: shiftright(shingle_hash, 32).cast("int")
    )


def _are_sketches_similar(left: Column, right: Column) -> Column:
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, _SKETCH_SIZE)
    shared = array_intersect(bottom_k, array_intersect(left, right))
    return size(shared) > _NEAR_DUPLICATE_THRESHOLD * size(bottom_k)


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, replace each run of digits with 0 and split it into words."""
    return split_words(regexp_replace(lower(line), r"\d+", "0"))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(
            transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    return evaluate_once(split("text", "\n"), join_remaining_lines)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _shingle_hashes(words: Column) -> Column:
    def hash_shingles(word_hashes: Column) -> Column:
        start_hashes = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - _SHINGLE_SIZE + 1, lit(0))
        )
        return transform(
            start_hashes,
            lambda first, i: xxhash64(
                first, *(word_hashes[i + n] for n in range(1, _SHINGLE_SIZE))
            ),
        )

    return evaluate_once(transform(words, lambda word: xxhash64(word)), hash_shingles)


def _count_repeated_shingle_words(windows: Column) -> Column:
    """Count the words covered by repeated shingles, sorting by hash to avoid a quadratic search."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = get(sorted_entries, i - 1)["hash"]
            next_hash = get(sorted_entries, i + 1)["hash"]
            return (entry["hash"] == prev_hash) | (entry["hash"] == next_hash)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(_SHINGLE_SIZE))
        )

    entries = transform(
        windows,
        lambda shingle_hash, i: struct(shingle_hash.alias("hash"), i.alias("start")),
    )
    starts = evaluate_once(sort_array(entries), find_repeated_starts)
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        evaluate_once(starts, count_covered_words)
    )
