"""Subword segmentation of words whose lattice is too large for one row, without materializing the edges."""

import heapq
from array import array
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.llm.batches import Columns, map_batches
from scorebook.llm.lattice import word_key
from scorebook.llm.pieces import Vocabulary


def segment_long_words(
    words: DataFrame, vocabulary: Vocabulary, partitions: int
) -> DataFrame:
    """Return the same output as ``segment_words`` for words of any length. Each word is processed by a single task."""

    def segment_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for key, word in zip(batch["key"], batch["word"]):
            yield [key.as_py()], [_encode_word(word.as_py(), vocabulary)]

    keyed_words = words.select(word_key(col("word")).alias("key"), "word").repartition(
        partitions, "key"
    )
    return map_batches(keyed_words, segment_batch, "key string, ids binary")


def _encode_word(word: str, vocabulary: Vocabulary) -> bytes:
    packed = bytearray()
    for piece in (_segment_bpe if vocabulary.is_bpe else _segment_viterbi)(
        word, vocabulary
    ):
        if piece in vocabulary.pieces:
            ids = [vocabulary.pieces[piece][0]]
        elif vocabulary.byte_ids:
            ids = [vocabulary.byte_ids[byte] for byte in piece.encode()]
        else:
            ids = [vocabulary.unknown_id]
        for piece_id in ids:
            packed += piece_id.to_bytes(vocabulary.id_bytes)
    return bytes(packed)


def _segment_bpe(word: str, vocabulary: Vocabulary) -> Iterator[str]:
    """Segment a word by merging adjacent pieces in rank order, breaking ties from the left.

    ``sizes`` holds each piece's length at its start offset, and 0 elsewhere.
    """
    ranks = vocabulary.merge_ranks()
    word_len = len(word)
    sizes = array("H", [1]) * word_len

    def get_merge_key(start: int) -> int | None:
        """Return the heap key (rank, then start) for merging the piece at ``start`` with the next, or ``None``."""
        next_start = start + sizes[start]
        rank = (
            ranks.get(word[start : next_start + sizes[next_start]])
            if start < next_start < word_len
            else None
        )
        return None if rank is None else rank * word_len + start

    merge_heap = [
        merge for merge in map(get_merge_key, range(word_len)) if merge is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        merge = heapq.heappop(merge_heap)
        start = merge % word_len
        if get_merge_key(start) != merge:
            continue
        next_start = start + sizes[start]
        sizes[start], sizes[next_start] = sizes[start] + sizes[next_start], 0
        prev_start = max(start - 1, 0)
        while not sizes[prev_start]:
            prev_start -= 1
        for merge in {get_merge_key(prev_start), get_merge_key(start)} - {None}:
            heapq.heappush(merge_heap, merge)
    return (word[start : start + size] for start, size in enumerate(sizes) if size)


def _segment_viterbi(word: str, vocabulary: Vocabulary) -> Iterator[str]:
    """Segment a word with a Viterbi search.

    Path costs are stored for recent positions only. Every position stores its last piece's length for backtracking.
    """
    max_piece_len = max(map(len, vocabulary.pieces))
    recent_costs = deque([0], max_piece_len)
    last_piece_sizes = array("H", [0])
    for stop in range(1, len(word) + 1):
        paths = []
        for size, prefix_cost in enumerate(recent_costs, 1):
            if (piece := vocabulary.pieces.get(word[stop - size : stop])) or size == 1:
                paths.append(
                    (
                        prefix_cost
                        + (piece[1] if piece else vocabulary.unknown_cost)[0],
                        stop - size,
                    )
                )
        cost, start = min(paths)
        recent_costs.appendleft(cost)
        last_piece_sizes.append(stop - start)
    boundaries = array("q", [len(word)])
    while boundaries[-1]:
        boundaries.append(boundaries[-1] - last_piece_sizes[boundaries[-1]])
    return (
        word[stop - last_piece_sizes[stop] : stop]
        for stop in reversed(boundaries)
        if stop
    )
