"""A bit-level language model based on logistic context mixing.

Several predictors estimate each bit of a text, each using counts keyed by the hash of a different context.
A mixer computes a weighted sum of their log-odds, with weights selected by the bit's position in its byte,
and a refiner calibrates the result based on its confidence. The design follows Mahoney, "Adaptive weighing
of context models for lossless data compression" (2005).

Counts are additive, so they are aggregated over the whole training corpus in parallel. The mixer and
refiner are updated online, always after predicting, and are reset for every text. Each score is therefore
independent of the other scored texts and is a true code length.
"""

import math
from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from scorebook.llm import arrays
from scorebook.llm.batches import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    map_texts,
    sanitize_text,
)
from scorebook.llm.context_counts import (
    LOG_ODDS_UNIT,
    ContextCounts,
    count_events,
    lookup_frequent_odds,
    lookup_rare_odds,
)
from scorebook.storage.scratch import scratch_tables, write_and_read

# Context lengths in bytes, one per predictor. A final predictor uses the current word prefix.
_ORDERS = (3, 4)
_INITIAL_WEIGHTS = (0.37, 0.37, 0.37)
_SALTS = arrays.hash64(np.arange(1, len(_INITIAL_WEIGHTS) + 1))
_MIXER_LEARNING_RATE = 0.2
_REFINER_LEARNING_RATE = 0.1
# The refiner is a piecewise-linear function of the mixed log-odds, with a learned slope change at each knot.
_KNOTS = (1.5, 4.0)
# Number of bytes between mixer and refiner updates, regardless of text length.
_STEP_BYTES = 32
_HISTORY_BYTES = 8
_BLOCK_BYTES = 1 << 15
# Each byte's contribution to a word hash is precomputed for this many positions, and computed on demand for longer words.
_PRECOMPUTED_POSITIONS = 255
_BYTE_HASHES = arrays.hash64(np.arange((_PRECOMPUTED_POSITIONS + 1) << 8))


def fit_bit_predictors(
    training: DataFrame, text: str = "text", table_bits: int = 23
) -> ContextCounts:
    """Count the bytes that follow each context in the training texts, with no limit on the number of contexts.

    The odds of frequent events are broadcast in a table of ``4 * 2 ** table_bits`` bytes, whose size affects only performance.
    Nulls are treated as empty texts. With no training data, every bit has probability 0.5.
    """
    if not 9 <= table_bits <= 30:
        raise ValueError("table_bits must be from 9 to 30")
    texts = training.select(sanitize_text(text))
    return count_events(
        texts,
        lambda chunk: _ByteStream(_normalise_texts(chunk)).counted(),
        slots=1 << (table_bits - 2),
    )


def score_texts(
    docs: DataFrame, predictors: ContextCounts, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of each text), ``n_bytes``, ``bits`` and ``bits_per_byte``.

    Texts are normalised before scoring: ASCII letters are lower-cased, words are joined by single spaces,
    and a terminator is appended, which counts as one byte. Null and blank texts reduce to the terminator;
    long texts are not truncated. Identical texts get identical scores, and empty input gives an empty result.
    Existing columns are preserved, except that those named above are overwritten. The texts are shuffled
    once, to join them with the odds of their rare contexts. Scores are joined back on a digest of the text,
    so ``docs`` is read twice.
    """
    frequent = predictors.frequent
    join_key = f"digest_{uuid4().hex}"
    digest = unhex(sha2(sanitize_text(text), 256))

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in batch.to_pylist():
            stream = _decompress_stream(row["packed"])
            rare_odds = np.frombuffer(b"".join(row["odds"] or []), np.uint64)
            yield row["digests"], stream.sizes, _code_lengths(
                _lookup_stream_odds(stream, frequent.value, rare_odds), stream.sizes
            )

    # Scoring is vectorised across the texts in a chunk, so grouping similar lengths minimises the number of steps.
    texts = docs.select(
        digest.alias("digest"), sanitize_text(text)
    ).sortWithinPartitions(octet_length("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        compressed = map_texts(
            texts, _compress_chunk, "digests array<binary>, packed binary"
        )
        chunks = materialize(
            compressed.withColumn("chunk", monotonically_increasing_id())
        )
        odds = lookup_rare_odds(
            chunks, lambda payload: _decompress_stream(payload).blocks(), predictors
        )
        joined = chunks.join(odds.hint("merge"), "chunk", "left")
        code_lengths = map_batches(
            joined, score_batch, f"{join_key} binary, n_bytes long, bits double"
        )
        scores = write_and_read(
            code_lengths.groupBy(join_key).agg(
                F.min("n_bytes").alias("n_bytes"), F.min("bits").alias("bits")
            )
        )
    scored = (
        docs.withColumn(join_key, digest)
        .drop("n_bytes", "bits")
        .join(scores, join_key, "left")
        .drop(join_key)
    )
    bits = col("bits")
    return scored.withColumns(
        {"score": -bits * math.log10(2), "bits_per_byte": bits / col("n_bytes")}
    )


class _ByteStream:
    """Normalised, newline-terminated texts concatenated into one byte array."""

    def __init__(self, data: np.ndarray):
        self.data = data
        ends = np.flatnonzero(data == ord("\n")) + 1
        self.sizes = np.diff(ends, prepend=0)
        self.starts = ends - self.sizes
        padded = np.concatenate([np.zeros(_HISTORY_BYTES, np.uint8), data])
        # Sliding 8-byte windows viewed as integers, with the most recent byte as the most significant.
        self._histories = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield the events for all bytes in order, in bounded-size blocks with one row per predictor."""
        for start, data, word_hashes in self._words():
            histories = self._histories_within_texts(start, start + len(data))
            contexts = np.stack(
                [*(histories >> (64 - 8 * order) for order in _ORDERS), word_hashes]
            )
            yield _to_events(contexts, _SALTS[:, None], data)

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same events as ``blocks``, aggregated into sorted batches of (events, counts).

        An n-gram is a byte plus its longest context. There are few distinct n-grams, so counts for all orders are derived from them.
        """
        max_order, blocks = max(_ORDERS), self._words()
        for chunk_start in range(0, len(self.data), CHUNK_BYTES):
            chunk_size = min(CHUNK_BYTES, len(self.data) - chunk_start)
            ngrams = np.empty(chunk_size, np.uint64)
            word_events = np.empty(chunk_size, np.uint64)
            for start, data, word_hashes in islice(blocks, CHUNK_BYTES // _BLOCK_BYTES):
                span = slice(start - chunk_start, start - chunk_start + len(data))
                ngrams[span] = (
                    self._histories_within_texts(start, start + len(data))
                    >> (64 - 8 * max_order)
                    << 8
                    | data
                )
                word_events[span] = _to_events(word_hashes, _SALTS[-1], data)
            yield _value_counts(word_events)
            ngrams, counts = _value_counts(ngrams)
            for order, salt in zip(_ORDERS, _SALTS):
                contexts = ngrams >> 8 * (max_order - order + 1)
                events, inverse = np.unique(
                    _to_events(contexts, salt, ngrams & 255), return_inverse=True
                )
                yield events, np.bincount(inverse, counts).astype(np.int64)

    def _words(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each block's start offset, its bytes, and the hash of the word prefix before each byte."""
        prefix_size, prefix_hash = 0, 0
        for start in range(0, len(self.data), _BLOCK_BYTES):
            data = self.data[start : start + _BLOCK_BYTES]
            word_hashes, prefix_size = _word_hashes(data, prefix_size, prefix_hash)
            prefix_hash = word_hashes[-1]
            yield start, data, word_hashes[:-1]

    def _histories_within_texts(self, start: int, stop: int) -> np.ndarray:
        """Return the history before each byte in the range, masking bytes from earlier texts with terminators."""
        histories = self._histories[start:stop].copy()
        first, last = self.starts.searchsorted([start - max(_ORDERS), stop])
        for offset in range(max(_ORDERS)):
            positions = self.starts[first:last] + offset - start
            positions = positions[(positions >= 0) & (positions < len(histories))]
            histories.view(np.uint8).reshape(-1, _HISTORY_BYTES)[
                positions, : _HISTORY_BYTES - offset
            ] = ord("\n")
        return histories


def _to_events(
    contexts: np.ndarray, salt: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    """Hash each context and pack it with its next byte into an event. Modifies ``contexts`` in place."""
    contexts += salt
    contexts *= arrays.GOLDEN_RATIO_64
    contexts &= ~np.uint64(255)
    contexts |= next_bytes.astype(np.uint64)
    return contexts


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts. Sorts ``values`` in place."""
    values.sort()
    run_starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[run_starts], np.diff(run_starts, append=len(values))


def _word_hashes(
    data: np.ndarray, prefix_size: int, prefix_hash: int
) -> tuple[np.ndarray, int]:
    """Return the word prefix hash before each byte and after the last, plus the length of the trailing partial word."""
    starts = np.append(0, np.flatnonzero((data == ord(" ")) | (data == ord("\n"))) + 1)
    sizes = np.diff(starts, append=len(data) + 1)
    word_starts = np.repeat(starts, sizes)
    positions = np.arange(1, len(data) + 1) - word_starts[:-1]
    positions[: sizes[0]] += prefix_size
    is_precomputed = sizes.max() + prefix_size <= _PRECOMPUTED_POSITIONS
    byte_keys = positions << 8 | data
    hashes = np.cumulative_sum(
        _BYTE_HASHES[byte_keys] if is_precomputed else arrays.hash64(byte_keys),
        include_initial=True,
    )
    hashes -= hashes[word_starts]
    hashes[: sizes[0]] += np.uint64(prefix_hash)
    return hashes, sizes[-1] - 1 + (prefix_size if len(sizes) == 1 else 0)


def _normalise_texts(texts: pa.Array) -> np.ndarray:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    return arrays.to_bytes(
        pc.binary_join_element_wise(pc.binary_join(words, " "), "\n", "")
    )[0]


def _compress_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
    data = _normalise_texts(chunk["text"])
    yield [chunk["digest"].to_pylist()], [
        len(data).to_bytes(8) + pa.Codec("zstd", 1).compress(data, asbytes=True)
    ]


def _decompress_stream(payload: bytes) -> _ByteStream:
    return _ByteStream(
        np.frombuffer(
            pa.Codec("zstd").decompress(payload[8:], int.from_bytes(payload[:8])),
            np.uint8,
        )
    )


def _lookup_stream_odds(
    stream: _ByteStream, frequent: np.ndarray, rare_odds: np.ndarray
) -> np.ndarray:
    """Return each byte's odds per predictor. ``rare_odds`` covers the distinct events missing from ``frequent``, sorted by event."""
    odds = np.empty((len(_SALTS), len(stream.data)), np.uint64)
    offset = 0
    misses = []
    positions = []
    for events in stream.blocks():
        block_size = events.shape[1]
        odds[:, offset : offset + block_size], is_rare = lookup_frequent_odds(
            events, frequent
        )
        rare_indices = np.flatnonzero(is_rare)
        misses.append(events.take(rare_indices))
        positions.append(
            rare_indices
            + rare_indices // block_size * (len(stream.data) - block_size)
            + offset
        )
        offset += block_size
    odds.put(
        np.concatenate(positions),
        rare_odds[np.unique(np.concatenate(misses), return_inverse=True)[1]],
    )
    return odds


def _code_lengths(odds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each text's code length in bits, vectorised across texts, with an online update after every step."""
    weights = np.tile(np.array(_INITIAL_WEIGHTS, np.float32), (len(sizes), 8, 1, 1))
    slopes = np.zeros((len(sizes), len(_KNOTS)), np.float32)
    starts = arrays.sizes_to_offsets(sizes)
    nats = np.zeros(len(sizes))
    for rows in np.array_split(
        np.argsort(sizes), -(-len(sizes) * _STEP_BYTES // _BLOCK_BYTES)
    ):
        offsets = np.arange(_STEP_BYTES)
        while len(rows := rows[sizes[rows] > offsets[0]]):
            step_odds = odds.take(
                offsets[:, None] + starts[rows], axis=1, mode="clip"
            ).transpose(0, 2, 1)
            loss, weights[rows], slopes[rows] = _mixer_step(
                step_odds, offsets < sizes[rows, None], weights[rows], slopes[rows]
            )
            nats[rows] += loss
            offsets += _STEP_BYTES
    return nats / math.log(2)


def _mixer_step(
    step_odds: np.ndarray, is_text: np.ndarray, weights: np.ndarray, slopes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one gradient step on a batch of texts. Return the log loss in nats and the updated mixer weights and refiner slopes.

    Inputs are the log-odds of the observed bit. This does not leak the label, since the mixer and refiner
    are odd functions: for the opposite bit, only the sign would differ.
    """
    n_texts, step_bytes = is_text.shape
    # Put the bits of all texts on the last axis, so the vectorised inner loops stay long even though a step is short.
    inputs = (
        np.ascontiguousarray(step_odds.transpose(0, 2, 1))
        .view(np.int8)
        .astype(np.float32)
    )
    inputs.reshape(-1, step_bytes, n_texts, 8)[:, ~is_text.T] = 0

    logits = np.einsum(
        "pb,psb->sb",
        np.multiply(weights.reshape(8 * n_texts, -1).T, LOG_ODDS_UNIT, order="C"),
        inputs,
    )
    ramps = [logits.clip(-knot, knot) for knot in _KNOTS]
    for ramp, slope in zip(ramps, slopes.T):
        logits += slope.repeat(8) * ramp
    # The observed bit's probability is (1 + margin) / 2.
    margins = np.tanh(
        np.multiply(logits.clip(-16, 16, out=logits), 0.5, out=logits), out=logits
    )
    likelihood_ratios = 1 + margins
    log_ratios = (
        np.log(likelihood_ratios, out=likelihood_ratios).sum(axis=0).reshape(n_texts, 8)
    )
    # Padding has zero log-odds, so computing the loss relative to a probability of 0.5 excludes it.
    loss = 8 * math.log(2) * is_text.sum(axis=1) - log_ratios.sum(axis=1)

    # These are twice the errors. Halving their sums is cheaper than halving every element.
    errors = np.subtract(1, margins, out=margins)
    scale = 0.5 / step_bytes
    mixer_grad = np.einsum("sb,psb->pb", errors, inputs).T.reshape(weights.shape)
    slope_grad = (
        np.array([np.einsum("sb,sb->b", errors, ramp) for ramp in ramps])
        .reshape(-1, n_texts, 8)
        .sum(axis=2)
        .T
    )
    return (
        loss,
        weights + _MIXER_LEARNING_RATE * LOG_ODDS_UNIT * scale * mixer_grad,
        slopes + _REFINER_LEARNING_RATE * scale * slope_grad,
    )
