"""Tests that stored prefix token counts match the reference tokenizer for every prefix."""

import os
import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from claimsieve.llm import token_counts as counting
from claimsieve.llm.queries import token_counts
from claimsieve.llm.tables import read_documents
from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'ll",
    "'re",
    "'s",
    "l",
    "1",
    "23",
    ".",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "é",
    "日本",
    "😀",
    "\0",
    "\x1c",
    "\x85",
    "\xa0",
    "՘",
]
FRAGMENTS += ["=" * 30, "a" * 50]


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return counting.load_tokenizer(spark, TOKENIZER_PATH)


def test_prefix_counts_match_reference_on_edge_case_texts(spark, tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(600)]
    for row in counting.with_prefix_counts(
        documents(spark, enumerate(texts)), tokenizer
    ).collect():
        assert row.prefix_counts == [
            count(row.text[:n]) for n in range(len(row.text) + 1)
        ]


def test_truncation_returns_longest_prefix_within_token_budget(spark, tokenizer):
    text = "An internationally misunderstood example"
    counts_df = counting.with_prefix_counts(documents(spark, [(1, text)]), tokenizer)
    prefixes = [text[:n] for n in range(len(text) + 1)]
    expected = [max((p for p in prefixes if count(p) <= n), key=len) for n in range(6)]
    assert (
        list(counts_df.select(*map(counting.truncated, range(6))).first()) == expected
    )
    actual = counts_df.select(
        *(counting.tokens_in_prefix(lit(n)) for n in (0, 12, 99))
    ).first()
    assert list(actual) == [0, count(text[:12]), count(text)]


def test_query_matches_reference_on_stored_documents(spark, small_dir):
    texts = dict(read_documents(spark, small_dir).select("doc_id", "text").collect())
    actual = token_counts(spark, small_dir).collect()
    assert len(actual) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, n_chars in actual:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 512,
        )
        assert count(text[:n_chars]) <= 512
        assert n_chars == len(text) or count(text[: n_chars + 1]) > 512


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer):
    rows = [*make_edge_case_rows(), (6, "ab" * 40_000, None)]
    docs = add_conflicting_columns(documents(spark, rows), "prefix_counts")
    actual = (
        counting.with_prefix_counts(docs, tokenizer)
        .select(counting.total_tokens())
        .collect()
    )
    assert [total for (total,) in actual] == [count(text) for _, text, _ in rows]
    assert counting.with_prefix_counts(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        counting.load_tokenizer(
            spark, TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k")
        )
