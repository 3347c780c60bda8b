"""Document quality scoring based on similarity to a trusted corpus relative to the raw corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data selection
for language models via importance resampling" (2023). A text's score is its log-likelihood ratio per
n-gram. A fixed threshold replaces resampling, so filtering is deterministic.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.llm import arrays
from scorebook.llm.batches import Columns, count_buckets, with_text_columns

_BLANK, _LETTER, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _BLANK
            if bytes([b]).isspace()
            else _LETTER if b > 127 or bytes([b]).isalnum() else _MARK
        )
        for b in range(256)
    ],
    np.uint8,
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_NGRAM_SIZE = 3


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    text_column: str = "text",
    buckets: int = 10_000,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in ``trusted_df`` to that in ``raw_df``.

    All texts in both DataFrames are counted, including duplicates; nulls are treated as empty strings.
    Trusted counts are smoothed towards the raw distribution, so sparse data yields log ratios near
    zero and an empty ``trusted_df`` yields all zeros.
    """
    trusted_counts, raw_counts = (
        count_buckets(
            docs, text_column, lambda texts: [_hash_ngrams(texts, buckets)[0]], buckets
        )
        for docs in (trusted_df, raw_df)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    trusted_probs = (trusted_counts + buckets * raw_probs) / (
        trusted_counts.sum() + buckets
    )
    return np.log(trusted_probs / raw_probs)


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text_column: str = "text",
    min_log_ratio: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without a shuffle.

    ================== ==========================================================================
    ``n_words``        Number of words, delimited by ASCII whitespace
    ``word_chars``     Number of code points in those words
    ``n_symbols``      Number of characters from ``#*$%&|<>``
    ``n_dup_lines``    Number of non-blank lines that duplicate an earlier line
    ``n_repeat_words`` Number of words covered by a trigram that repeats within the text
    ``log_ratio``      Mean of ``log_ratios`` over the text's n-grams; 0 if it has none
    ``base_failed``    Fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated
    ``kept``           Not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``
    ================== ==========================================================================

    A value exactly at a threshold passes. Null and blank texts have all-zero metrics and fail; long texts
    are not truncated. Rows are scored independently, including duplicates, and empty input returns an
    empty result. Existing columns with the names above are overwritten; all others are preserved.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        bucket_ids, row_indices = _hash_ngrams(texts, len(log_ratios))
        totals = np.bincount(row_indices, log_ratios[bucket_ids], len(texts))
        counts = np.bincount(row_indices, minlength=len(texts))
        return *_compute_text_metrics(texts), totals / np.maximum(counts, 1)

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (
        with_text_columns(docs, text_column, compute_metrics, schema)
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        )
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram.

    A token is a run of letters and digits, or a run of punctuation. Case is preserved, since all-caps
    text and stray punctuation are strong signals of low quality.
    """
    data, offsets = arrays.to_bytes(pc.binary_join_element_wise(texts, "", " "))
    byte_kinds = _BYTE_KINDS.take(data)
    run_starts = np.flatnonzero(np.diff(byte_kinds, prepend=np.uint8(255)))
    # Tabulation hashing: a token's hash is the sum of one random value per pair of adjacent bytes.
    byte_pairs = data.astype(np.uint16)
    byte_pairs[1:] |= byte_pairs[:-1] << 8
    byte_pairs[run_starts] &= 255
    run_hashes = np.add.reduceat(
        arrays.hash64(np.arange(1, 65537)).astype(np.uint32).take(byte_pairs),
        run_starts,
        dtype=np.uint32,
    )
    is_token = byte_kinds[run_starts] != _BLANK
    token_hashes = run_hashes[is_token].astype(np.uint64)
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts[is_token], offsets))
    )
    is_same_row = row_indices[1:] == row_indices[:-1]
    ngrams = np.concatenate(
        [token_hashes, ((token_hashes[:-1] << 32) | token_hashes[1:])[is_same_row]]
    )
    return ((arrays.hash64(ngrams) >> 32) * buckets >> 32).view(
        np.int64
    ), np.concatenate([row_indices, row_indices[1:][is_same_row]])


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = arrays.split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(
            arrays.sizes_to_offsets(word_values)[
                arrays.sizes_to_offsets(words.per_text)
            ]
        )

    vocab_bytes, offsets = arrays.to_bytes(words.vocabulary)
    symbol_counts = np.diff(
        arrays.sizes_to_offsets(_IS_SYMBOL.take(vocab_bytes))[offsets]
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    repeat_counts = sum_per_text(_is_in_repeated_window(words))
    return (
        words.per_text,
        sum_per_text(word_lengths[words.ids]),
        sum_per_text(symbol_counts[words.ids]),
        _count_duplicate_lines(texts),
        repeat_counts,
    )


def _is_in_repeated_window(words: arrays.TokenizedTexts) -> np.ndarray:
    window_counts = np.maximum(words.per_text - _REPEAT_NGRAM_SIZE + 1, 0)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    is_repeated = (
        arrays.occurrence_counts(
            arrays.window_ids(
                words, _REPEAT_NGRAM_SIZE, window_counts, groups=row_indices
            )
        )
        > 1
    )
    window_starts = (
        arrays.sizes_to_offsets(words.per_text)[row_indices]
        + arrays.positions_in_runs(window_counts)
    )[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[window_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return is_covered


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(line_lists.flatten()), "")
    row_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    lines = arrays.dictionary_encode_words(
        line_lists.flatten().filter(has_word), row_indices, len(texts)
    )
    distinct_keys = np.unique(lines.ids.astype(np.int64) * len(texts) + row_indices)
    return lines.per_text - np.bincount(
        distinct_keys % len(texts), minlength=len(texts)
    )
