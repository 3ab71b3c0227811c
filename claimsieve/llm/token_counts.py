"""Compute exact token counts for every prefix of a text with a byte-level BPE tokenizer.

``with_prefix_counts`` computes the counts once. Lengths, budgets and truncation points are then
plain column expressions that need no tokenizer. The counts are not monotonic: one more character
may complete a word that encodes as a single token.
"""

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    element_at,
    get,
    greatest,
    left,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Regex
from tokenizers.normalizers import Replace

from claimsieve.llm.batches import run_start_mask, iter_text_slices
from claimsieve.llm.byte_pairs import BpeMerges
from claimsieve.sources.files import Location

PREFIX_COUNTS_COLUMN = "prefix_counts"

# Character classes; all other characters are class 0.
_SPACE, _LETTER, _NUMBER = 1, 2, 3
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to their own code point in a tokenizer file; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Tokenizer:
    """BPE merges, a pattern matching special tokens, and a character class lookup table."""

    merges: BpeMerges
    specials: re.Pattern
    kinds: np.ndarray


class _PretokenizedBatch(NamedTuple):
    """Concatenated texts with their text and pre-token boundaries.

    Truncating a text at an offset in ``unstable_cuts`` changes its trailing pre-tokens.
    """

    text: str
    text_edges: np.ndarray
    piece_edges: np.ndarray
    specials: list[tuple[int, int]]
    unstable_cuts: np.ndarray


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Read a plain byte-level BPE from a JSON file of the ``tokenizers`` library."""
    config = json.loads(Location(spark, path).read_text())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "ignore_merges",
        "end_of_word_suffix",
        "continuing_subword_prefix",
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, model_options),
    ]
    unsupported_settings += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
        or any(unsupported_settings)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {0x100 + n: byte for n, byte in enumerate(non_printable_bytes)}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair)
        for pair in pairs
    ]
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    return Tokenizer(BpeMerges(merges), special_pattern, _classify_code_points())


def with_prefix_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``prefix_counts``: element n is the token count of the first n code points of ``text``.

    A null or empty text produces ``[0]``. Rows are processed independently, and a task's memory
    usage is proportional to its longest text.
    """
    rows = docs.drop(PREFIX_COUNTS_COLUMN).select(struct("*").alias("row"))

    def append_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["row"].field("text").fill_null("")
            for row_slice in iter_text_slices(texts):
                prefix_counts = _compute_prefix_counts(
                    texts[row_slice].to_pylist(), tokenizer
                )
                yield batch[row_slice].append_column(
                    PREFIX_COUNTS_COLUMN, prefix_counts
                )

    schema = StructType(
        [*rows.schema, StructField(PREFIX_COUNTS_COLUMN, ArrayType(IntegerType()))]
    )
    return rows.mapInArrow(append_prefix_counts, schema).select(
        "row.*", PREFIX_COUNTS_COLUMN
    )


def total_tokens() -> Column:
    return element_at(PREFIX_COUNTS_COLUMN, -1).cast("long")


def tokens_in_prefix(n_chars: Column) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    return coalesce(
        get(PREFIX_COUNTS_COLUMN, greatest(n_chars, lit(0))), total_tokens()
    )


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        PREFIX_COUNTS_COLUMN, lambda count, n_chars: when(count <= budget, n_chars)
    )
    full_length = when(total_tokens() <= budget, size(PREFIX_COUNTS_COLUMN) - 1)
    return coalesce(full_length, array_max(valid_lengths)).cast("long")


def truncated(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return left("text", max_chars_within_budget(budget).cast("int"))


def _classify_code_points() -> np.ndarray:
    """Return each code point's character class, using the tokenizer library's Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, negated_pattern in (
        (_SPACE, r"\S+"),
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
    ):
        char_classes[
            _code_points(Replace(Regex(negated_pattern), "").normalize_str(all_chars))
        ] = char_class
    return char_classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _compute_prefix_counts(texts: list[str], tokenizer: Tokenizer) -> pa.Array:
    """Compute prefix token counts, re-tokenizing the last two pre-tokens at each unstable cut."""
    batch = _pretokenize(texts, tokenizer)
    counts = _cumulative_token_counts(batch, tokenizer)
    cuts = batch.unstable_cuts
    lookback_starts = batch.piece_edges[
        np.maximum(np.searchsorted(batch.piece_edges, cuts) - 2, 0)
    ]
    tail_starts = np.maximum(
        lookback_starts, batch.text_edges[np.searchsorted(batch.text_edges, cuts) - 1]
    )
    tails = _pretokenize(
        [batch.text[start:cut] for start, cut in zip(tail_starts, cuts)], tokenizer
    )
    counts[cuts] = counts[tail_starts] + np.diff(
        _cumulative_token_counts(tails, tokenizer)[tails.text_edges]
    )
    counts_per_text = [
        counts[start : end + 1] - counts[start]
        for start, end in pairwise(batch.text_edges)
    ]
    return pa.array(counts_per_text, pa.list_(pa.int32()))


def _pretokenize(texts: list[str], tokenizer: Tokenizer) -> _PretokenizedBatch:
    """Split texts into the pre-tokens that a byte-level tokenizer encodes independently.

    A pre-token is a special token, an English contraction or a run of one character class. The last
    character of a whitespace run is split off when text follows: a space joins the next run, and
    any other whitespace character becomes its own pre-token.
    """
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    code_points = _code_points(joined)
    char_classes = tokenizer.kinds[code_points]
    special_spans = [
        match.span()
        for start, end in pairwise(text_offsets)
        for match in tokenizer.specials.finditer(joined, start, end)
    ]
    is_hard_boundary = np.zeros(len(joined) + 1, bool)
    is_hard_boundary[[*text_offsets, *chain(*special_spans)]] = True

    is_boundary = np.append(run_start_mask(char_classes), True) | is_hard_boundary
    whitespace_ends = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[whitespace_ends] = True
    is_boundary[whitespace_ends[code_points[whitespace_ends] == ord(" ")] + 1] = False
    contraction_spans = [
        (start, end)
        for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(joined))
        if is_boundary[start] and not is_hard_boundary[start + 1 : end].any()
    ]
    interior_offsets = [
        offset
        for start, end in contraction_spans + special_spans
        for offset in range(start + 1, end)
    ]
    is_boundary[[end for _, end in contraction_spans]] = True
    is_boundary[interior_offsets] = False
    unstable_cuts = np.append(
        whitespace_ends[char_classes[whitespace_ends - 1] == _SPACE] + 1,
        interior_offsets,
    ).astype(np.int64)
    return _PretokenizedBatch(
        joined, text_offsets, np.flatnonzero(is_boundary), special_spans, unstable_cuts
    )


def _cumulative_token_counts(
    batch: _PretokenizedBatch, tokenizer: Tokenizer
) -> np.ndarray:
    """Return cumulative token counts per code point, encoding each distinct pre-token only once."""
    if not batch.text:
        return np.zeros(1, np.int32)
    utf8_buffer = pa.py_buffer(batch.text.encode())
    offsets = pa.py_buffer(
        _char_boundaries(np.frombuffer(utf8_buffer, np.uint8))[batch.piece_edges]
    )
    pretokens = pa.LargeStringArray.from_buffers(
        len(batch.piece_edges) - 1, offsets, utf8_buffer
    )
    dict_encoded = pretokens.dictionary_encode()
    _, offsets, utf8_buffer = dict_encoded.dictionary.buffers()
    byte_offsets = np.frombuffer(offsets, np.int64, len(dict_encoded.dictionary) + 1)
    data = np.frombuffer(utf8_buffer, np.uint8, byte_offsets[-1])

    char_boundaries = _char_boundaries(data)
    counts = tokenizer.merges.prefix_counts(data, byte_offsets)[char_boundaries[1:] - 1]
    char_offsets = np.searchsorted(char_boundaries, byte_offsets)
    deltas = np.diff(counts, prepend=0)
    deltas[char_offsets[:-1]] = counts[char_offsets[:-1]]
    deltas_by_pretoken = pa.LargeListArray.from_arrays(
        char_offsets, deltas.astype(np.int16)
    )
    deltas = np.append(
        np.int16(0), deltas_by_pretoken.take(dict_encoded.indices).flatten()
    )
    for start, end in batch.specials:
        deltas[start + 1 : end], deltas[end] = 0, 1
    return np.cumsum(deltas, dtype=np.int32)


def _char_boundaries(utf8: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(utf8 & 0xC0 != 0x80, True))
