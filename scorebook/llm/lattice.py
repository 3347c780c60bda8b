"""Subword segmentation in Spark SQL: a join builds each word's lattice, and a Viterbi search finds its best path."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    conv,
    element_at,
    explode,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from scorebook.llm.pieces import Vocabulary, gap_ranks
from scorebook.llm.tables import arrow_to_dataframe

_LONGEST_PLAIN_KEY = 63
# A BPE cost holds a merge rank for the gap before each character, last gap first.
# The ranks are packed as binary because Spark copies bytes faster than arrays.
_RANK_BYTES = 4
_NO_MERGE = b"\xff" * _RANK_BYTES


def word_key(word: Column) -> Column:
    """Return a word's join key: the word itself, or its SHA-256 digest if it is too long to repeat on every edge."""
    return when(octet_length(word) <= _LONGEST_PLAIN_KEY, word).otherwise(
        sha2(word, 256)
    )


def segment_words(
    words: DataFrame, vocabulary: Vocabulary, partitions: int
) -> DataFrame:
    """Return the ``key`` of each distinct ``word`` and its piece ``ids``, packed as big-endian bytes.

    The words are shuffled once, into ``partitions`` partitions. Their edges need no further shuffle because
    the piece lookup tables, whose size depends only on the model, are broadcast.
    """
    max_piece_len = max(map(len, vocabulary.pieces))
    keyed_words = words.select(word_key(col("word")).alias("key"), "word").repartition(
        partitions, "key"
    )
    edges = broadcast(_build_edge_table(words.sparkSession, vocabulary))
    positions = _longest_pieces(keyed_words, vocabulary, max_piece_len).join(
        edges, "piece_id", "left"
    )
    # Every character gets an edge, even if it is out of vocabulary, so that every position is reachable.
    char_edge = struct(
        lit(1).alias("size"),
        coalesce("ids", _unknown_ids(substring("backwards", 1, 1), vocabulary)).alias(
            "ids"
        ),
        coalesce(
            "cost", lit(_edge_cost(vocabulary.unknown_cost, vocabulary.is_bpe))
        ).alias("cost"),
    )
    position = struct("last", char_edge.alias("single"), "longer")
    lattices = positions.groupBy("key").agg(
        sort_array(collect_list(position)).alias("lattice")
    )
    return lattices.select(
        "key", _viterbi(col("lattice"), vocabulary.is_bpe, max_piece_len).alias("ids")
    )


def _longest_pieces(
    keyed_words: DataFrame, vocabulary: Vocabulary, max_piece_len: int
) -> DataFrame:
    """Return one row per position ``last`` of each word, with the ``piece_id`` of the longest piece ending there."""
    # Extract the reversed text ending at each position in one scan; a substring by position would rescan the word
    # each time. This also emits positions in the order the Viterbi search needs, so the later sort is cheap.
    lookbehinds = reverse(
        regexp_extract_all(
            reverse("word"), lit(f"(?s)(?=(.{{1,{max_piece_len}}}))."), 1
        )
    )
    substrings = (
        keyed_words.select("key", posexplode(lookbehinds).alias("last", "behind"))
        .withColumn("reach", length("behind"))
        .withColumn("size", explode(sequence(lit(1), "reach")))
        .withColumn("backwards", substring("behind", 1, col("size")))
    )
    # Spark joins faster on a single numeric key than on a string. Comparing the strings with a range
    # predicate instead of equality keeps them out of the join key.
    is_suffix = (xxhash64("backwards") == col("hash")) & col("backwards").between(
        col("tail"), col("tail")
    )
    matched = substrings.join(
        broadcast(_build_suffix_table(keyed_words.sparkSession, vocabulary)),
        is_suffix,
        "left",
    )
    prev_char = substring("behind", col("size") + 1, 1)
    is_longest = (col("size") == col("reach")) | ~contains("preceded_by", prev_char)
    return matched.filter(
        when(col("tail").isNull(), col("size") == 1).otherwise(is_longest)
    )


def _viterbi(lattice: Column, is_bpe: bool, max_piece_len: int) -> Column:
    """Return the packed piece ids of the best path through a word's lattice.

    The accumulator holds the best path to each recent position, latest first. Each step compares the
    edges that end at one position using two numbers per edge, and builds the path for the best edge only.
    """

    def get_merge_rank(cost: Column, offset: Column) -> Column:
        """Return the rank of the merge across the gap ``offset`` characters before the end."""
        return substring(cost, offset * _RANK_BYTES - (_RANK_BYTES - 1), _RANK_BYTES)

    def update_paths(paths: Column, position: Column) -> Column:
        def get_prefix_path(edge: Column) -> Column:
            return element_at(paths, edge.size)

        def select_best_edge(shorter: Column, longer: Column) -> Column:
            if is_bpe:
                # Rank ties go to the leftmost merge, which is the one across the start of the longer edge.
                prefer_longer = get_merge_rank(
                    longer.cost, shorter.size
                ) < get_merge_rank(
                    get_prefix_path(shorter).cost, longer.size - shorter.size
                )
            else:
                prefer_longer = (
                    get_prefix_path(longer).cost + longer.cost
                    <= get_prefix_path(shorter).cost + shorter.cost
                )
            return when(prefer_longer, longer).otherwise(shorter)

        def extend_path(edge: Column) -> Column:
            if is_bpe:
                cost = substring(
                    concat(edge.cost, get_prefix_path(edge).cost),
                    1,
                    max_piece_len * _RANK_BYTES,
                )
            else:
                cost = get_prefix_path(edge).cost + edge.cost
            return struct(
                cost.alias("cost"),
                concat(get_prefix_path(edge).ids, edge.ids).alias("ids"),
            )

        best_path = aggregate(
            coalesce(position.longer, array()),
            position.single,
            select_best_edge,
            extend_path,
        )
        return F.slice(array_prepend(paths, best_path), 1, max_piece_len)

    zero_cost = lit(b"") if is_bpe else lit(0).cast("long")
    return aggregate(
        lattice,
        array(struct(zero_cost.alias("cost"), lit(b"").alias("ids"))),
        update_paths,
    )[0].ids


def _build_suffix_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a lookup table of reversed piece suffixes (``tail``).

    Each row has the characters that extend the suffix to a longer one, and the id of the longest piece it ends with.
    """
    ids = {piece[::-1]: piece_id for piece, (piece_id, _) in vocabulary.pieces.items()}
    preceded_by, piece_ids = {}, {}
    for suffix in sorted(
        {piece[:size] for piece in ids for size in range(1, len(piece) + 1)}
    ):
        preceded_by[suffix], piece_ids[suffix] = "", ids.get(
            suffix, piece_ids.get(suffix[:-1])
        )
        if len(suffix) > 1:
            preceded_by[suffix[:-1]] += suffix[-1]
    columns = {
        "tail": list(piece_ids),
        "preceded_by": list(preceded_by.values()),
        "piece_id": list(piece_ids.values()),
    }
    return arrow_to_dataframe(spark, pa.table(columns)).withColumn(
        "hash", xxhash64("tail")
    )


def _build_edge_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a lookup table of lattice edges with one row per piece.

    ``ids`` and ``cost`` describe the piece's last character. ``longer`` lists the edges for its
    multi-character suffixes that are in the vocabulary, shortest first.
    """
    ids, costs = zip(*vocabulary.pieces.values())
    fields = {
        "size": pa.array(map(len, vocabulary.pieces), pa.int32()),
        "ids": [piece_id.to_bytes(vocabulary.id_bytes) for piece_id in ids],
        "cost": [_edge_cost(cost, vocabulary.is_bpe) for cost in costs],
    }
    edges = pa.record_batch(fields).to_struct_array()
    index = {piece: row for row, piece in enumerate(vocabulary.pieces)}
    _, last_ids, last_costs = edges.take(
        pa.array([index.get(piece[-1]) for piece in index], pa.int32())
    ).flatten()
    suffix_lists = (
        [piece[-size:] for size in range(2, len(piece) + 1)] for piece in index
    )
    suffix_idx = pa.array(
        [[index[s] for s in suffixes if s in index] for suffixes in suffix_lists],
        pa.list_(pa.int32()),
    )
    suffix_edges = pa.ListArray.from_arrays(
        suffix_idx.offsets, edges.take(suffix_idx.values)
    )
    return arrow_to_dataframe(
        spark,
        pa.table(
            {
                "piece_id": ids,
                "ids": last_ids,
                "cost": last_costs,
                "longer": suffix_edges,
            }
        ),
    )


def _edge_cost(cost: list[int], is_bpe: bool) -> bytes | int:
    if not is_bpe:
        return cost[0]
    return (
        b"".join(rank.to_bytes(_RANK_BYTES) for rank in reversed(gap_ranks(cost)))
        + _NO_MERGE
    )


def _unknown_ids(character: Column, vocabulary: Vocabulary) -> Column:
    width = vocabulary.id_bytes
    if not vocabulary.byte_ids:
        return lit(vocabulary.unknown_id.to_bytes(width))
    byte_id_lookup = lit(
        b"".join(piece_id.to_bytes(width) for piece_id in vocabulary.byte_ids)
    )

    def append_byte_id(ids: Column, hex_byte: Column) -> Column:
        return concat(
            ids,
            substring(
                byte_id_lookup, conv(hex_byte, 16, 10).cast("int") * width + 1, width
            ),
        )

    return aggregate(
        regexp_extract_all(F.hex(character), lit(".."), 0), lit(b""), append_byte_id
    )
