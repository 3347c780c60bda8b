"""A toxicity classifier trained with positive-unlabelled (PU) learning, without negative examples.

Moderation yields confirmed toxic texts, while the rest of a corpus is unlabelled. Given the class prior,
the negative-class risk is the risk on the unlabelled texts minus the toxic texts' contribution to it.
Training clips this estimate at zero, because PU models overfit by driving it negative. The estimator
is from Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017).
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, sha2

from scorebook.llm import arrays
from scorebook.llm.batches import Columns, map_texts, sanitize_text, with_text_columns
from scorebook.llm.tables import distinct_sample, deduplicate_by_id
from scorebook.storage.scratch import scratch_tables

_PREFIX_LENGTHS = (4, 6, 8)
_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—"
# Feature selection thresholds: the surprise (in nats) of a term's excess in toxic texts, and its precision.
_MIN_SURPRISE = 4.5
_MIN_PRECISION = 0.5
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.5
_L1_PENALTY = 0.2


class ToxicityModel(NamedTuple):
    """Logistic regression weights for the presence of words and word prefixes. Prefixes end in ``*``."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def fit_toxicity(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    text_col: str = "text",
    max_toxic: int = 10_000,
    max_unlabelled: int = 40_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on confirmed toxic texts and unlabelled texts, where ``prior`` is the toxic fraction of the latter.

    Spark counts terms over the deduplicated texts of both tables and selects every informative term.
    Weights are fitted on hash samples of at most ``max_toxic`` and ``max_unlabelled`` distinct texts, each
    reduced to the selected terms; only the terms and these term lists are collected to the driver. Null is
    treated as an empty text. If either table is empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    with scratch_tables(toxic_df.sparkSession) as materialize:
        text_dfs = [_distinct_texts(df, text_col) for df in (toxic_df, unlabelled_df)]
        text_counts = [df.count() for df in text_dfs]
        if not all([*text_counts, max_toxic, max_unlabelled]):
            return ToxicityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))
        terms = _select_informative_terms(text_dfs, text_counts, prior)
        sample_specs = [(toxic_df, max_toxic), (unlabelled_df, max_unlabelled)]
        samples = [
            materialize(distinct_sample(df.select(sanitize_text(text_col)), n, seed))
            for df, n in sample_specs
        ]
        weights = _minimise_risk(
            *(_build_feature_matrix(sample, terms) for sample in samples),
            prior,
            len(terms),
        )
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the text, which is never truncated. Null and blank texts score like a text
    with no known terms. Identical texts get identical scores, and empty input gives empty output. Existing
    columns with these two names are replaced; all others are preserved. Requires no shuffle.
    """

    def score_batch(texts: pa.Array) -> Columns:
        _, row_ids, term_ids = _find_terms(texts, pa.array(model.terms, pa.string()))
        return [
            _sigmoid(
                np.bincount(row_ids, model.weights[term_ids], len(texts)) + model.bias
            )
        ]

    scored_df = with_text_columns(df, text_col, score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _FeatureMatrix(NamedTuple):
    """A sparse matrix with one row per distinct term list, plus the number of texts per row.

    The last two columns are bias features: one for non-empty term lists, the other for the empty list.
    """

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def risks(self, weights: np.ndarray, label: int) -> np.ndarray:
        """Return, per term, its texts' share of the mean sigmoid loss with all labelled toxic (+1) or not (-1)."""
        losses = (
            _sigmoid(-label * np.bincount(self.rows, weights[self.terms]))
            * self.counts
            / self.counts.sum()
        )
        return np.bincount(self.terms, losses[self.rows], len(weights))


def _minimise_risk(
    toxic: _FeatureMatrix, unlabelled: _FeatureMatrix, prior: float, term_count: int
) -> np.ndarray:
    """Minimise the logistic risk with AdaGrad, using an L1 penalty to suppress terms selected by chance.

    A weight's gradient is the negative-class sigmoid risk minus the positive-class risk over the texts
    containing that term. The non-negative estimator therefore applies per term, and one overfitted term
    can't offset the errors of others. Texts with no terms form their own group and share the bias.
    """
    weights = np.zeros(term_count + 2)
    squared_gradient_sum = np.full(term_count + 2, 1e-6)
    weights[-2:] = np.log(prior / (1 - prior))
    penalty = _L1_PENALTY * prior / toxic.counts.sum()
    for _ in range(_TRAINING_STEPS):
        positive_risks = prior * toxic.risks(weights, 1)
        negative_risks = np.maximum(
            unlabelled.risks(weights, -1) - prior * toxic.risks(weights, -1), 0
        )
        gradient = negative_risks - positive_risks
        gradient[-2:] = gradient[-2:].sum()
        squared_gradient_sum += gradient**2
        learning_rates = _LEARNING_RATE / np.sqrt(squared_gradient_sum)
        weights -= learning_rates * gradient
        weights[:-2] = np.maximum(weights[:-2] - learning_rates[:-2] * penalty, 0)
    return weights[:-1]


def _distinct_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Deduplicate texts, shuffling only those that have duplicates."""
    return deduplicate_by_id(
        df.select(sanitize_text(text_col)).withColumn("id", sha2("text", 256)), "id"
    ).select("text")


def _select_informative_terms(
    text_dfs: list[DataFrame], text_counts: list[int], prior: float
) -> list[str]:
    def count_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        vocabulary, _, term_ids = _find_terms(chunk["text"])
        yield vocabulary, np.bincount(term_ids, minlength=len(vocabulary))

    toxic_counts_df, unlabelled_counts_df = (
        map_texts(df, count_terms, "term string, n long")
        .groupBy("term")
        .agg(F.sum("n").alias(name))
        for df, name in zip(text_dfs, ("toxic", "unlabelled"))
    )
    observed = col("toxic")
    expected = (coalesce("unlabelled", lit(0)) + 1) * (text_counts[0] / text_counts[1])
    surprise = observed * log(observed / expected) - observed + expected
    is_informative = (
        (observed > expected)
        & (surprise >= _MIN_SURPRISE)
        & (prior * observed / expected >= _MIN_PRECISION)
    )
    selected_df = (
        toxic_counts_df.filter(observed > 1)
        .join(unlabelled_counts_df, "term", "left")
        .filter(is_informative)
    )
    return sorted(row.term for row in selected_df.select("term").collect())


def _build_feature_matrix(df: DataFrame, vocabulary: list[str]) -> _FeatureMatrix:
    def encode_terms(chunk: pa.RecordBatch) -> Iterator[Columns]:
        _, row_ids, term_ids = _find_terms(
            chunk["text"], pa.array(vocabulary, pa.string())
        )
        yield [
            pa.ListArray.from_arrays(
                arrays.sizes_to_offsets(np.bincount(row_ids, minlength=len(chunk))),
                term_ids,
            )
        ]

    term_lists, counts = zip(
        *sorted(
            map_texts(df, encode_terms, "terms array<int>")
            .groupBy("terms")
            .count()
            .collect()
        )
    )
    row_ids = np.repeat(
        np.arange(len(term_lists)), [len(terms) + 1 for terms in term_lists]
    )
    column_ids = np.concatenate(
        [
            [*terms, len(vocabulary)] if terms else [len(vocabulary) + 1]
            for terms in term_lists
        ]
    )
    return _FeatureMatrix(row_ids, column_ids, np.array(counts))


def _find_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (built from ``texts`` by default) and the indices of each distinct (text, term) pair."""
    data, offsets = arrays.to_bytes(texts)
    tokens = arrays.split_words(
        arrays.from_bytes(_PUNCTUATION_TO_SPACE.take(data), offsets)
    )
    words = pc.utf8_lower(pc.utf8_trim(tokens.vocabulary, _UNICODE_PUNCTUATION))
    prefixes = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in _PREFIX_LENGTHS
    ]
    candidate_terms = pa.concat_arrays([words, *prefixes])
    vocabulary = candidate_terms.unique() if vocabulary is None else vocabulary

    term_ids_by_word = arrays.lookup_indices(candidate_terms, vocabulary).reshape(
        len(prefixes) + 1, len(words)
    )
    has_term = (term_ids_by_word >= 0).any(axis=0)[tokens.ids]
    term_ids = term_ids_by_word[:, tokens.ids[has_term]]
    packed_pairs = np.sort(((tokens.rows[has_term] << 32) + term_ids)[term_ids >= 0])
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return vocabulary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
