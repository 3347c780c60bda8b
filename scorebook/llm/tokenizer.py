"""SentencePiece encoding and decoding of whole corpora.

Texts are pre-tokenized into *words* at boundaries that no piece can span, so the encoding is unchanged.
Lattice segmentation runs once per distinct word in the corpus. Token ids for the most frequent words are
broadcast, up to a size limit, and those for the remaining words are joined back to their documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    length,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)

from scorebook.functions.columns import column
from scorebook.llm import arrays
from scorebook.llm.batches import (
    Columns,
    chunk_slices,
    limit_arrow_batch_size,
    map_batches,
    map_texts,
    sanitize_text,
)
from scorebook.llm.lattice import segment_words, word_key
from scorebook.llm.long_words import segment_long_words
from scorebook.llm.pieces import Vocabulary
from scorebook.llm.tables import frequent_word_filter, deduplicate_by_id
from scorebook.storage.scratch import scratch_tables, write_and_read

# Each byte of a word produces about three lattice edges, which a task sorts in memory.
_WORD_BYTES_PER_TASK = 300_000
# A word's lattice must fit in one row, so longer words are segmented without one. The token ids are identical.
MAX_WORD_CHARS = 1 << 15


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each document, returning its integer id, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the token ids decode to the original text. With byte fallback this always holds,
    even for a literal U+2581, which is encoded as bytes rather than treated as a space. No BOS or EOS
    tokens are added. ``broadcast_bytes`` affects only performance.

    Null and empty texts have no tokens, and long texts and words are not truncated. Ties between
    segmentations are broken in favour of the longer final piece. Rows with a null id are dropped, the rest
    are deduplicated by id, and other columns are ignored. Empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    codec = _Codec(vocabulary)
    texts_df = deduplicate_by_id(
        docs.select(
            column(id_column).cast("long").alias("id"), sanitize_text(text_column)
        ),
        "id",
    )
    with scratch_tables(docs.sparkSession) as materialize:
        partial_counts_df = map_texts(
            texts_df, codec.count_words, "word string, n long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        word_bytes = octet_length("word")
        is_long = length("word") > MAX_WORD_CHARS
        total_bytes, has_long_words = counts_df.agg(
            F.sum(word_bytes), bool_or(is_long)
        ).first()
        n_tasks = max((total_bytes or 0) // _WORD_BYTES_PER_TASK, sc.defaultParallelism)
        best_paths_df = segment_words(counts_df.filter(~is_long), vocabulary, n_tasks)
        if has_long_words:
            best_paths_df = best_paths_df.union(
                segment_long_words(counts_df.filter(is_long), vocabulary, n_tasks)
            )
        segmented_df = materialize(best_paths_df)

        def with_token_ids(words_df: DataFrame) -> DataFrame:
            return words_df.withColumn("key", word_key(col("word"))).join(
                segmented_df, "key"
            )

        is_frequent = frequent_word_filter(
            counts_df, word_bytes * (1 + vocabulary.id_bytes) + 8, broadcast_bytes
        )
        frequent_df = with_token_ids(counts_df.filter(is_frequent)).select(
            "word", "ids"
        )
        frequent_broadcast = sc.broadcast(frequent_df.toArrow().combine_chunks())

        rare_df = map_texts(
            texts_df,
            lambda chunk: codec.rare_words(chunk, frequent_broadcast.value),
            "id long, place int, word string",
        )
        ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"].alias(
            "rare_ids"
        )
        rare_ids_df = write_and_read(
            with_token_ids(rare_df).repartition("id").groupBy("id").agg(ordered_ids)
        )

    joined_df = map_texts(texts_df, _compress, "id long, size int, packed binary").join(
        rare_ids_df, "id", "left"
    )
    schema = "id long, token_ids array<int>, n_tokens long, round_trip boolean"
    encoded_df = map_batches(
        joined_df, lambda batch: codec.assemble(batch, frequent_broadcast.value), schema
    )
    return encoded_df.withColumnRenamed("id", id_column)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each array of token ids into ``text_column``, overwriting it if present. Requires no shuffle.

    Control ids produce no output. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD. An
    empty array decodes to an empty string, and a null array to null.
    """
    codec = _Codec(vocabulary)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                codec.spell(ids[row_slice].flatten(), token_counts[row_slice])
                for row_slice in chunk_slices(token_counts)
            ]
        )

    ids = column(token_ids_column).cast("array<long>")
    decoded_text = when(
        ids.isNotNull(), make_valid_utf8(decode_ids(ids).cast("string"))
    )
    return limit_arrow_batch_size(df).withColumn(text_column, decoded_text)


class _Codec:
    """Per-chunk operations for splitting texts into words, assembling their token ids and decoding them."""

    def __init__(self, vocabulary: Vocabulary):
        self._prefix = vocabulary.prefix
        self._id_type = f">u{vocabulary.id_bytes}"
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self._unknown_id = vocabulary.unknown_id
        # Splitting between two bytes is safe unless they are adjacent in some piece or belong to the same character.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocabulary.pieces), np.uint8
        )
        self._may_cut[piece_bytes[:-1], piece_bytes[1:]] = False

    def count_words(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = self._words(chunk["text"])
        yield words.vocabulary, np.bincount(words.ids)

    def rare_words(
        self, chunk: pa.RecordBatch, frequent_words: pa.Table
    ) -> Iterator[Columns]:
        """Yield occurrences of words not in ``frequent_words``, with document id and position among its rare words."""
        words = self._words(chunk["text"])
        is_rare = (_lookup_frequent_indices(words, frequent_words) < 0)[words.ids]
        row_indices = words.rows[is_rare]
        positions = arrays.positions_in_runs(np.bincount(row_indices))
        yield chunk["id"].take(row_indices), positions, words.vocabulary.take(
            words.ids[is_rare]
        )

    def assemble(
        self, batch: pa.RecordBatch, frequent_words: pa.Table
    ) -> Iterator[Columns]:
        """Concatenate the token ids of each text's words and decode them as a round-trip check."""
        for row_slice in chunk_slices(batch["size"].to_numpy()):
            chunk = batch[row_slice]
            texts = _decompress(chunk)
            words = self._words(texts)
            lookup_indices = _lookup_frequent_indices(words, frequent_words)[words.ids]
            is_rare = lookup_indices < 0
            lookup_indices[is_rare] = len(frequent_words) + np.arange(is_rare.sum())
            packed_ids = pa.concat_arrays(
                [*frequent_words["ids"].chunks, chunk["rare_ids"].flatten()]
            ).take(lookup_indices)
            data, offsets = arrays.to_bytes(packed_ids)
            ids = pa.array(data.view(self._id_type).astype(np.int32))
            offsets = (
                offsets[arrays.sizes_to_offsets(words.per_text)]
                // np.dtype(self._id_type).itemsize
            )
            round_trip = pc.equal(
                self.spell(ids, np.diff(offsets)), texts.cast(pa.binary())
            )
            yield chunk["id"], pa.ListArray.from_arrays(offsets, ids), np.diff(
                offsets
            ), round_trip

    def spell(self, ids: pa.Array, token_counts: np.ndarray) -> pa.Array:
        """Decode the flattened ``ids`` into one byte string per text, given each text's token count."""
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, offsets = arrays.to_bytes(self._spellings.take(ids))
        texts = arrays.from_bytes(
            data, offsets[arrays.sizes_to_offsets(token_counts)]
        ).cast(pa.binary())
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), "")
        return pc.if_else(pc.starts_with(texts, self._prefix), without_prefix, texts)

    def _words(self, texts: pa.Array) -> arrays.TokenizedTexts:
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        data, text_offsets = arrays.to_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, text_offsets))
        )
        return arrays.dictionary_encode_words(
            arrays.from_bytes(data, word_offsets), row_indices, len(texts)
        )


def _lookup_frequent_indices(
    words: arrays.TokenizedTexts, frequent_words: pa.Table
) -> np.ndarray:
    """Return the row index in ``frequent_words`` of each distinct word in a chunk, or -1 if absent."""
    # Build the hash table on the chunk's words, the smaller side. Unmatched frequent words go to a sentinel slot.
    row_indices = np.full(len(words.vocabulary) + 1, -1, np.int32)
    row_indices[arrays.lookup_indices(frequent_words["word"], words.vocabulary)] = (
        np.arange(len(frequent_words))
    )
    return row_indices[:-1]


def _compress(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Compress the texts, which dominate the final shuffle; zstd output is a third smaller than Spark's own codec's."""
    codec = pa.Codec("zstd", 1)
    compressed = [
        codec.compress(text.as_buffer(), asbytes=True) for text in chunk["text"]
    ]
    yield chunk["id"], pc.binary_length(chunk["text"]), compressed


def _decompress(chunk: pa.RecordBatch) -> pa.Array:
    codec = pa.Codec("zstd")
    rows = zip(chunk["packed"].to_pylist(), chunk["size"].to_pylist())
    texts = [
        codec.decompress(compressed, size, asbytes=True) for compressed, size in rows
    ]
    return pa.array(texts, pa.binary()).view(pa.string())
