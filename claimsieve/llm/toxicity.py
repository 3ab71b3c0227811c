"""Toxicity scoring with a weighted finite-state clause grammar.

A lexicon maps each word to a class, and ``clause_grammar`` matches insulting or threatening
clauses. Scores follow a noisy-OR model: the probability that a clause is abusive is its pattern
weight times the probability that any of its terms is used abusively, and a document is toxic if
any clause is abusive. Labelled examples extend the lexicon and tune the term and pattern weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from claimsieve.llm.batches import iter_text_slices
from claimsieve.llm.clause_grammar import (
    ABUSE_CLASSES,
    ALPHABET,
    WORD_CLASSES,
    build_transition_table,
)
from claimsieve.llm.columns import evaluate_once, null_to_empty, with_struct_fields
from claimsieve.llm.examples import sample_labelled_docs

THRESHOLD = 0.5

# Probability that a document with no matched clauses is toxic.
_LEAK_PROBABILITY = 0.005
# A term is a word, or a stem of one of these lengths followed by "*".
_STEM_LENGTHS = (7, 6, 5, 4)
# Terms that share a prefix form a family. Candidate terms are selected for appearing toxic, so
# each family starts with non-toxic pseudo-counts to offset the selection bias.
_FAMILY_PREFIX_LENGTH = 5
_FAMILY_PRIOR_STRENGTH = 5
_LISTED_TERM_WEIGHT = 0.9
_NEW_TERM_WEIGHT = 0.05
_MIN_TERM_WEIGHT = 0.1
_MIN_TOXIC_DOCS = 3
_MIN_PRECISION = 0.7
_EM_ITERATIONS = 100

_CLAUSES_SCHEMA = "array<struct<pattern string, terms array<string>, weight double>>"
_CLAUSE_ARROW_TYPE = pa.struct(
    {"pattern": pa.string(), "terms": pa.list_(pa.string()), "weight": "double"}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for abusive terms and clause patterns, each between 0 and 1."""

    terms: dict[str, float]
    patterns: dict[str, float]


def untrained_model() -> ToxicityModel:
    """Return a model with the built-in abusive terms and the grammar's default weights."""
    terms = {
        word: _LISTED_TERM_WEIGHT
        for word_class in ABUSE_CLASSES
        for word in WORD_CLASSES[word_class]
    }
    transitions = (
        transition for state in build_transition_table() for transition in state
    )
    return ToxicityModel(
        terms, {pattern: weight for _, pattern, weight in transitions if pattern}
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents, using the ``toxic`` column of ``labels``.

    Up to ``max_terms`` words and stems that occur mostly in toxic examples become candidate
    insults. Candidates that merely co-occur with other abuse get low weights and are dropped.
    Returns ``untrained_model()`` if there are no usable labels.
    """
    examples = sample_labelled_docs(
        docs.select("doc_id", "text"), labels, "toxic", max_examples
    )
    prior = untrained_model()
    candidate_weights = dict.fromkeys(
        _find_candidate_terms(examples, max_terms), _NEW_TERM_WEIGHT
    )
    initial_model = ToxicityModel(candidate_weights | prior.terms, prior.patterns)
    matched = score_toxicity(examples, initial_model).filter(size("clauses") > 0)
    train_data = matched.select(xxhash64("text").alias("digest"), "label", "clauses")
    train_data = train_data.dropDuplicates(["digest", "label"]).toArrow()
    sort_keys = [("digest", "ascending"), ("label", "ascending")]
    return (
        _fit_weights(train_data.sort_by(sort_keys), initial_model, prior)
        if len(train_data)
        else prior
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the matched ``clauses``.

    The score depends only on the full ``text``, so identical texts get identical scores regardless
    of other columns. Null or empty text gets the minimum score.
    """

    def build_prediction(clauses: Column) -> Column:
        p_benign = aggregate(
            clauses, lit(1 - _LEAK_PROBABILITY), lambda acc, c: acc * (1 - c["weight"])
        )
        predicted = (1 - p_benign >= THRESHOLD).cast("int")
        return struct(
            (1 - p_benign).alias("score"),
            predicted.alias("predicted"),
            clauses.alias("clauses"),
        )

    transitions = build_transition_table()

    @arrow_udf(_CLAUSES_SCHEMA)
    def match_clauses(texts: pa.Array) -> pa.Array:
        matches = (
            c
            for chunk in iter_text_slices(texts)
            for c in _match_abusive_clauses(texts[chunk], transitions, model)
        )
        return pa.array(list(matches), pa.list_(_CLAUSE_ARROW_TYPE))

    return with_struct_fields(
        docs, evaluate_once(match_clauses(_normalise_text("text")), build_prediction)
    )


def _normalise_text(text_col: str) -> Column:
    """Lowercase the text and pad non-word characters with spaces."""
    return regexp_replace(
        lower(null_to_empty(text_col)), r"[^a-z \p{L}\p{M}\p{N}]", " $0 "
    )


def _find_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    word = col("word")
    n_toxic = col("toxic")
    n_total = col("total")
    doc_words = examples.select(
        "label", explode(array_distinct(split(_normalise_text("text"), " ")))
    )
    word_counts = doc_words.toDF("label", "word").groupBy("word")
    word_counts = word_counts.agg(
        F.sum("label").alias("toxic"), count("*").alias("total")
    )
    stems = (
        when(length(word) >= n, concat(left(word, lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = when(word.rlike(r"^\p{L}"), array_compact(array(word, *stems)))
    term_counts = word_counts.withColumn("term", explode(terms)).groupBy("term")
    term_counts = term_counts.agg(
        F.sum(n_toxic).alias("toxic"), F.sum(n_total).alias("total")
    )
    in_lexicon = col("term").isin(
        [word for words in WORD_CLASSES.values() for word in words]
    )
    is_candidate = (
        (n_toxic >= _MIN_TOXIC_DOCS)
        & (n_toxic >= _MIN_PRECISION * n_total)
        & ~in_lexicon
    )
    ranked_terms = (
        term_counts.filter(is_candidate).orderBy(n_toxic.desc(), "term").select("term")
    )
    return [row.term for row in ranked_terms.take(limit)]


def _match_abusive_clauses(
    texts: pa.Array, transitions: list, model: ToxicityModel
) -> Iterator[list[dict]]:
    """Yield each text's abusive clauses. Texts with no abusive terms skip the state machine."""
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.flatten().dictionary_encode()
    entries, symbol_ids, entry_ids = _look_up_tokens(encoded.dictionary, model)
    entry_ids = entry_ids[encoded.indices.to_numpy()]
    offsets = tokens.offsets.to_numpy()
    is_abusive = np.array([entry in model.terms for entry in entries])[entry_ids]
    terminator_id = entries.index("\n")
    for start, stop in zip(offsets, offsets[1:]):
        state, terms, clauses = 0, {}, []
        input_ids = (
            [*entry_ids[start:stop].tolist(), terminator_id]
            if is_abusive[start:stop].any()
            else []
        )
        for entry_id in filter(None, input_ids):
            state, pattern, _ = transitions[state][symbol_ids[entry_id]]
            if (entry := entries[entry_id]) in model.terms:
                terms[entry] = model.terms[entry]
            if pattern:
                weight = model.patterns[pattern] * (
                    1 - prod(1 - p for p in terms.values())
                )
                clauses.append(
                    {"pattern": pattern, "terms": list(terms), "weight": weight}
                )
                terms = {}
        yield clauses


def _look_up_tokens(
    tokens: pa.Array, model: ToxicityModel
) -> tuple[list[str], list[int], np.ndarray]:
    """Return the lexicon entries, their ``ALPHABET`` indices, and each token's entry index.

    Whole-word matches take precedence over stem matches. Entry 0 is reserved for skipped tokens
    and entry 1 for out-of-vocabulary words.
    """
    base_lexicon = {
        word: word_class for word_class, words in WORD_CLASSES.items() for word in words
    }
    lexicon = (
        {"": "word", " ": "word"} | dict.fromkeys(model.terms, "insult") | base_lexicon
    )
    entries = pa.array(lexicon.keys(), tokens.type)
    stems = pa.array(
        [entry[:-1] if entry.endswith("*") else None for entry in lexicon], tokens.type
    )
    stem_matches = (
        pc.index_in(pc.utf8_slice_codeunits(tokens, 0, n), stems) for n in _STEM_LENGTHS
    )
    fallback_ids = pc.utf8_is_alnum(pc.utf8_slice_codeunits(tokens, 0, 1)).cast(
        pa.int32()
    )
    entry_ids = pc.coalesce(pc.index_in(tokens, entries), *stem_matches, fallback_ids)
    return (
        list(lexicon),
        [ALPHABET.index(word_class) for word_class in lexicon.values()],
        entry_ids.to_numpy(),
    )


def _fit_weights(
    train_data: pa.Table, initial_model: ToxicityModel, prior: ToxicityModel
) -> ToxicityModel:
    """Fit the weights by expectation maximisation, counting each prior as one pseudo-observation.

    A new term's prior is the pooled weight of all terms with the same prefix, so rare forms of a
    word are smoothed toward its frequent forms.
    """
    doc_clauses = train_data["clauses"].combine_chunks()
    clause_terms = doc_clauses.flatten().field("terms")
    doc_idx, clause_idx = (
        pc.list_parent_indices(lists).to_numpy()
        for lists in (doc_clauses, clause_terms)
    )
    term_idx = pc.index_in(
        clause_terms.flatten(), pa.array(initial_model.terms.keys())
    ).to_numpy()
    pattern_idx = pc.index_in(
        doc_clauses.flatten().field("pattern"), pa.array(initial_model.patterns.keys())
    )
    pattern_idx = pattern_idx.to_numpy()
    is_toxic = train_data["label"].to_numpy()[doc_idx] == 1

    def update_weights(
        indices: np.ndarray, posteriors: np.ndarray, priors: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(indices, minlength=len(priors))
        return (np.bincount(indices, posteriors, len(priors)) + priors) / (counts + 1)

    term_priors = np.array([prior.terms.get(term, 0.0) for term in initial_model.terms])
    _, family_idx = np.unique(
        [term[:_FAMILY_PREFIX_LENGTH] for term in initial_model.terms],
        return_inverse=True,
    )
    family_counts = (
        np.bincount(family_idx[term_idx], minlength=len(family_idx))
        + _FAMILY_PRIOR_STRENGTH
    )
    pattern_priors = np.array(list(prior.patterns.values()))
    term_weights = np.array(list(initial_model.terms.values()))
    pattern_weights = pattern_priors
    for _ in range(_EM_ITERATIONS):
        p_any_term = -np.expm1(
            np.bincount(clause_idx, np.log1p(-term_weights[term_idx]))
        )
        clause_probs = np.stack(
            [
                p_any_term * pattern_weights[pattern_idx],
                pattern_weights[pattern_idx],
                p_any_term,
            ]
        )
        log_p_benign = np.log1p(-clause_probs[0])
        p_others_benign = (1 - _LEAK_PROBABILITY) * np.exp(
            np.bincount(doc_idx, log_p_benign)[doc_idx] - log_p_benign
        )
        likelihood, likelihood_given_term, likelihood_given_pattern = np.where(
            is_toxic, 1 - p_others_benign * (1 - clause_probs), 1 - clause_probs
        )
        term_posteriors = (
            term_weights[term_idx] * (likelihood_given_term / likelihood)[clause_idx]
        )
        family_weights = (
            np.bincount(family_idx[term_idx], term_posteriors, len(family_idx))
            / family_counts
        )
        term_weights = update_weights(
            term_idx,
            term_posteriors,
            np.where(term_priors > 0, term_priors, family_weights[family_idx]),
        )
        pattern_weights = update_weights(
            pattern_idx,
            pattern_weights[pattern_idx] * likelihood_given_pattern / likelihood,
            pattern_priors,
        )

    has_support = (term_priors > 0) | (
        np.bincount(term_idx, minlength=len(term_weights)) > 0
    )
    fitted_terms = zip(initial_model.terms, (term_weights * has_support).tolist())
    return ToxicityModel(
        {term: weight for term, weight in fitted_terms if weight >= _MIN_TERM_WEIGHT},
        dict(zip(initial_model.patterns, pattern_weights.tolist())),
    )
