"""Vectorized helpers for text chunks within a task: byte buffers, tokenization, hashing and word n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for hashing: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, in order. Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return dictionary_encode_words(
        tokens.flatten().filter(is_word), row_indices, len(texts)
    )


def dictionary_encode_words(
    words: pa.Array, row_indices: np.ndarray, text_count: int
) -> TokenizedTexts:
    """Dictionary-encode words so that identical words share an id."""
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        row_indices,
        np.bincount(row_indices, minlength=text_count),
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective avalanche mixer."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> 32
        values *= GOLDEN_RATIO_64
    return values ^ (values >> 32)


def window_columns(
    symbols: np.ndarray, words: TokenizedTexts, width: int, window_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a symbol array per position in each text's first ``window_counts`` windows, zero-padded past its end."""
    padded = np.zeros(len(symbols) + width * len(window_counts), symbols.dtype)
    padded[np.arange(len(symbols)) + width * words.rows] = symbols
    starts = np.repeat(
        sizes_to_offsets(words.per_text + width)[:-1], window_counts
    ) + positions_in_runs(window_counts)
    return (padded[offset:][starts] for offset in range(width))


def window_ids(
    words: TokenizedTexts,
    width: int,
    window_counts: np.ndarray,
    groups: np.ndarray | None = None,
) -> np.ndarray:
    """Assign window ids without hashing. Two ids are equal if and only if their words and ``groups`` match."""
    base = len(words.vocabulary) + 1
    ids = np.zeros(window_counts.sum(), np.int64) if groups is None else groups
    for symbols in window_columns(words.ids + 1, words, width, window_counts):
        if (int(ids.max(initial=0)) + 1) * base >= 2**63:
            ids = pa.array(ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        ids = ids * base + symbols
    return ids


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    ids = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(ids)[ids]
