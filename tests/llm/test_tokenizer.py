"""Tests for lattice tokenization against SentencePiece and brute-force segmentation, and for lossless round trips."""

import os
from itertools import product
from random import Random

import pytest
import sentencepiece

from scorebook.llm.lattice import segment_words
from scorebook.llm.long_words import segment_long_words
from scorebook.llm.pieces import Vocabulary, _bpe_merges, load_vocabulary
from scorebook.llm.tokenizer import MAX_WORD_CHARS, decode, encode
from scorebook.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, values


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, library):
    rng, vocabulary = Random(0), load_vocabulary()
    pieces = list(vocabulary.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "def f(x):\r\n\treturn x**2  # Größe, 漢字かな, مرحبا, 🧬",
        *[
            f"a{pattern * length}b{pattern * length}"
            for pattern in (" ", "-", "=", "ab")
            for length in range(1, 40)
        ],
        *[
            "".join(rng.choices(pieces, k=30)).replace(" ", rng.choice(["", " "]))
            for _ in range(300)
        ],
        prose(1, 400_000),
        prose(2, 3000).replace(" ", "").replace("é", ""),
    ]
    encoded = encode(make_texts_df(spark, texts), vocabulary, broadcast_bytes=3000)
    decoded = decode(encoded, vocabulary).orderBy("doc_id").toArrow()
    assert decoded["token_ids"].to_pylist() == library.encode(
        [text or "" for text in texts]
    )
    assert decoded["text"].to_pylist() == [text or "" for text in texts] and all(
        decoded["round_trip"].to_pylist()
    )


def test_long_words_without_safe_split_point_match_sentencepiece(spark, library):
    letters = prose(3, 20_000).replace(" ", "").replace("é", "")
    texts = [
        letters,
        "a few words",
        *[
            f"a {pattern * MAX_WORD_CHARS}{pattern} b"
            for pattern in ("the", "ст", "=", "-", " ")
        ],
    ]
    encoded = (
        encode(make_texts_df(spark, texts), load_vocabulary(), broadcast_bytes=3000)
        .orderBy("doc_id")
        .toArrow()
    )
    assert encoded["token_ids"].to_pylist() == library.encode(texts) and all(
        encoded["round_trip"].to_pylist()
    )


def test_unigram_model_selects_lowest_cost_segmentation(spark):
    def all_paths(word):
        prefixes = [
            word[:size]
            for size in range(1, len(word) + 1)
            if size == 1 or word[:size] in costs
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in all_paths(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    def rank(path):
        return sum(costs.get(piece, 20) for piece in path), [
            -len(piece) for piece in reversed(path)
        ]

    rng = Random(0)
    candidate_pieces = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("ab", repeat=size)
    ]
    costs = {
        piece: rng.randint(2, 6) for piece in candidate_pieces if rng.random() < 0.8
    }
    ids = {piece: token_id for token_id, piece in enumerate(costs, 1)}
    pieces = {piece: (ids[piece], [cost]) for piece, cost in costs.items()}
    vocabulary = Vocabulary(
        pieces, [b"?", *map(str.encode, costs)], [], 0, [20], is_bpe=False, prefix=""
    )
    words = {"".join(rng.choices("aaabbbc", k=rng.randint(1, 10))) for _ in range(300)}

    segmented = segment_words(
        create_df(spark, [(word,) for word in words], "word string"),
        vocabulary,
        partitions=2,
    )
    assert get_executed_plan(segmented).count("Exchange hashpartitioning") == 1
    best = {
        word: b"".join(
            ids.get(piece, 0).to_bytes(2) for piece in min(all_paths(word), key=rank)
        )
        for word in words
    }
    assert dict(segmented.collect()) == best
    long_df = segment_long_words(
        create_df(spark, [(word,) for word in words], "word string"),
        vocabulary,
        partitions=2,
    )
    assert dict(long_df.collect()) == best


def test_lattice_aggregation_reads_one_row_per_position(spark):
    words = ["=" * 60, " " * 50, " internationalization", "a🧬b"]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segmented = segment_words(
            create_df(spark, [(word,) for word in words], "word string"),
            load_vocabulary(),
            2,
        )
        assert len(segmented.collect()) == len(words)
    node = segmented._jdf.queryExecution().executedPlan()
    while "Aggregate" in node.nodeName() or not node.metrics().contains(
        "numOutputRows"
    ):
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() == sum(map(len, words))


def test_piece_tables_are_not_inlined_in_plan_and_broadcasts_are_small(spark):
    def get_broadcast_sizes(node):
        sizes = (
            [node.metrics().apply("dataSize").value()]
            if node.nodeName() == "BroadcastExchange"
            else []
        )
        children = [node.children().apply(i) for i in range(node.children().size())]
        return sizes + [
            size for child in children for size in get_broadcast_sizes(child)
        ]

    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segmented = segment_words(
            spark.range(3).selectExpr("string(id) AS word"), load_vocabulary(), 2
        )
        assert len(segmented.collect()) == 3
    assert "LocalTableScan" not in get_executed_plan(segmented)
    assert (
        0
        < max(get_broadcast_sizes(segmented._jdf.queryExecution().executedPlan()))
        < 10 << 20
    )


@pytest.mark.parametrize("merges_per_rank", [1, 5])
def test_dense_lattice_matches_rank_ordered_bpe_merges(spark, merges_per_rank):
    """Use a synthetic model in which "c" appears only inside longer pieces and "d" is out of vocabulary."""
    rng, ranks = Random(0), {}
    while len(ranks) < 150:
        piece = "".join(rng.choices([*"abc" * 10, *ranks], k=2))
        candidate_ranks = {piece: len(ranks) // merges_per_rank} | ranks
        if _bpe_merges(piece, candidate_ranks):
            ranks = candidate_ranks
    costs = {
        piece: merges
        for piece in ["a", "b", *ranks]
        if (merges := _bpe_merges(piece, ranks)) is not None
    }
    pieces = {
        piece: (token_id, cost)
        for token_id, (piece, cost) in enumerate(costs.items(), 1)
    }
    vocabulary = Vocabulary(
        pieces, [b"?", *map(str.encode, costs)], [], 0, [], is_bpe=True, prefix=""
    )
    words = {
        "".join(rng.choices([*"abcd" * 10, *pieces], k=rng.randint(1, 20)))
        for _ in range(1000)
    }
    df = create_df(
        spark,
        [(word,) for word in words | {piece * 9 for piece in pieces}],
        "word string",
    )

    assert dict(segment_words(df, vocabulary, 2).collect()) == dict(
        segment_long_words(df, vocabulary, 2).collect()
    )


def test_encode_handles_duplicates_null_ids_literal_space_marker_and_long_word(
    spark, without_broadcasts
):
    rows = [
        (1, "a▁b"),
        (1, "a▁b"),
        (None, "c"),
        (2, None),
        (3, "ст" * 20 * MAX_WORD_CHARS),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    encoded = encode(
        with_conflicting_columns(docs, "id", "word", "token_ids"),
        load_vocabulary(),
        broadcast_bytes=0,
    )
    *short_docs, long_doc = values(encoded, "doc_id", "n_tokens", "round_trip")
    assert short_docs == [(1, 5, True), (2, 0, True)] and long_doc == (
        3,
        pytest.approx(20 * MAX_WORD_CHARS, rel=0.001),
        True,
    )


def test_empty_input_round_trips_to_empty_output(spark):
    assert (
        decode(
            encode(make_texts_df(spark, []), load_vocabulary()), load_vocabulary()
        ).collect()
        == []
    )


def test_invalid_ids_decode_to_replacement_characters(spark, library):
    """The token IDs are synthetic."""
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, -1, None, 10**6],
        [lead_byte_id, word_id],
    ]
    decoded = decode(
        create_df(spark, list(enumerate(id_lists)), "text int, token_ids array<int>"),
        load_vocabulary(),
    )
    assert [row.text for row in decoded.collect()] == [
        None,
        "",
        "word",
        "word���",
        "� word",
    ]
