"""Test the unigram baseline against SQL, and the context-mixing model for normalisation, adaptation and ranking."""

import math
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from scorebook.llm import arrays, context_counts, context_mixing
from scorebook.llm.context_mixing import fit_bit_predictors, score_texts
from scorebook.llm.unigrams import unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    prose,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_table, create_df, values


@pytest.fixture(scope="module")
def predictors(spark):
    return fit_bit_predictors(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, *map(prose, range(300))]), table_bits=20
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_unigram_scores_match_sql_regardless_of_broadcast_size(
    spark, without_broadcasts, broadcast_bytes
):
    docs = make_texts_df(
        spark, [*EDGE_CASE_TEXTS * 2, *map(prose, range(20)), prose(0, 50_000).upper()]
    )
    docs = with_conflicting_columns(docs, "id", "word").withColumn(
        "held_out", col("doc_id") % 3 == 1
    )
    scores_df = unigram_scores(
        docs, docs.filter("NOT held_out"), broadcast_bytes=broadcast_bytes
    )
    assert_same_table(scores_df.toArrow(), run_reference_sql("unigram_scores", docs))


def test_unigram_scores_with_duplicate_and_null_ids(spark):
    docs = create_df(
        spark,
        [(1, "A b"), (1, "A b"), (None, "a"), (2, None)],
        "doc_id bigint, text string",
    )
    first, second = values(unigram_scores(docs, make_texts_df(spark, ["a a"])))
    assert first == (1, 3, 2, 3, pytest.approx(math.log10(3 / 6 * 1 / 6 * 2 / 6)))
    assert second == (2, 1, 1, 3, pytest.approx(math.log10(2 / 6)))


def test_handles_empty_inputs(spark):
    empty_df = make_texts_df(spark, [])
    single_doc_df = make_texts_df(spark, ["ab"])
    assert unigram_scores(empty_df, empty_df).isEmpty()
    assert values(unigram_scores(single_doc_df, empty_df)) == [(0, 2, 0, 0, 0.0)]
    untrained_model = fit_bit_predictors(empty_df, table_bits=10)
    assert score_texts(empty_df, untrained_model).collect() == []
    assert values(score_texts(single_doc_df, untrained_model), "bits_per_byte") == [
        pytest.approx(8)
    ]


def extract_events(data):
    return np.concatenate(
        list(context_mixing._ByteStream(np.frombuffer(data, np.uint8)).blocks()), axis=1
    )


def test_ngram_counting_matches_per_byte_event_counts(monkeypatch):
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 1 << 16)
    data = "".join(
        f"{text}\n"
        for text in ["", "a", "ori" * 30_000, "é" * 200, *map(prose, range(300))]
    ).encode()
    event_counts = context_counts._merge_counts(
        context_mixing._ByteStream(np.frombuffer(data, np.uint8)).counted()
    )
    assert all(
        map(
            np.array_equal,
            event_counts,
            np.unique(extract_events(data), return_counts=True),
        )
    )


def test_word_events_are_unaffected_by_long_preceding_word():
    assert np.array_equal(
        extract_events(b"tamori\n"), extract_events(b"x" * 300 + b"\ntamori\n")[:, 301:]
    )


def test_next_byte_probabilities_sum_to_one(predictors):
    query_events = np.stack(
        [
            extract_events(b"tamo ri" + bytes([byte]) + b"\n")[:, 7]
            for byte in range(256)
        ],
        axis=1,
    )
    events, counts = context_counts._merge_counts(
        map(context_counts._deserialize_shard, predictors.shards.collect())
    )
    log_odds = context_counts._log_odds(
        events, arrays.sizes_to_offsets(counts), query_events.reshape(-1)
    ).reshape(-1, 256, 1)
    rng = np.random.default_rng(0)
    weights = np.tile(rng.random((8, 1, len(log_odds))), (256, 1, 1, 1))
    calibration = np.tile(rng.random(2), (256, 1))
    nats = context_mixing._mixer_step(
        log_odds, np.ones((256, 1), bool), weights, calibration
    )[0]
    assert np.exp(-nats).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    ("first", "second", "is_shared"),
    [
        ("the tamor", "tamor", True),
        ("tamor", "lamor", False),
        ("tamori", "sukori", False),
        ("tamori", "stamori", False),
        ("x" * 300 + "ori", "y" * 40 + "ori", False),
        pytest.param(
            "x" + "ori" * 30_000,
            "y" + "ori" * 30_000,
            False,
            id="long words that differ",
        ),
        pytest.param(
            "a " + "ori" * 30_000, "ori" * 30_000, True, id="the same long word"
        ),
    ],
)
def test_word_context_distinguishes_words_of_any_length(first, second, is_shared):
    first_event, second_event = extract_events(f"{first}\n{second}\n".encode())[
        -1, [len(first), -1]
    ]
    assert (first_event == second_event) == is_shared


def test_scores_use_exact_counts_regardless_of_broadcast_size(
    spark, predictors, without_broadcasts
):
    def iter_bit_events(text):
        data = b"\n" * 4 + b" ".join(words_of(text)) + b"\n"
        for pos in range(4, len(data)):
            word = data[4:pos].rpartition(b" ")[2]
            contexts = list(enumerate([data[pos - 3 : pos], data[pos - 4 : pos], word]))
            yield from ((contexts, (256 + data[pos]) >> shift) for shift in range(8))

    def compute_log_loss(contexts, bits):
        ratios = [
            (counts[context, bits] + 0.05) / (counts[context, bits ^ 1] + 0.05)
            for context in contexts
        ]
        return math.log2(
            1
            + math.exp(
                -0.37 * sum(round(12 * math.log(ratio)) / 12 for ratio in ratios)
            )
        )

    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(10))]
    texts = ["", "qxz 0189", prose(3)[:24], prose(999)[:24]]
    counts = Counter(
        (context, bits)
        for text in train_texts
        for contexts, bits in iter_bit_events(text)
        for context in contexts
    )
    scores_df = score_texts(
        make_texts_df(spark, texts),
        fit_bit_predictors(make_texts_df(spark, train_texts), table_bits=9),
    )
    expected_bits = [
        sum(compute_log_loss(*event) for event in iter_bit_events(text))
        for text in texts
    ]
    assert [bits for _, bits in values(scores_df, "doc_id", "bits")] == pytest.approx(
        expected_bits, rel=1e-4
    )

    small_table_model = fit_bit_predictors(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, *map(prose, range(300))]), table_bits=9
    )
    docs = make_texts_df(spark, [*EDGE_CASE_TEXTS, *map(prose, range(290, 310))])
    actual, expected = (
        values(score_texts(docs, model), "doc_id", "bits")
        for model in (small_table_model, predictors)
    )
    assert actual == expected


def test_held_out_text_compresses_better_than_noise_and_mixer_adapts(spark, predictors):
    noise = "".join(Random(0).choices(string.ascii_lowercase[:20] + " ", k=300_000))
    texts = [
        prose(999, 2000),
        noise,
        prose(999, 2000)[::-1][:60],
        prose(999, 2000)[::-1][:60] * 200,
    ]
    bits_per_byte = dict(
        values(
            score_texts(make_texts_df(spark, texts), predictors),
            "doc_id",
            "bits_per_byte",
        )
    )
    assert bits_per_byte[0] < 2 and 6 < bits_per_byte[1] < 8.5
    assert bits_per_byte[3] < 0.9 * bits_per_byte[2]


def test_adaptation_rate_is_independent_of_position_in_text():
    """Use synthetic log-odds: zeros, which do not update the mixer, followed by a run of mispredictions."""
    mispredictions = np.full((3, 2048 * 8), -40, np.int8).view(np.uint64)
    log_odds = np.concatenate(
        [mispredictions, np.zeros((3, 64_000), np.uint64), mispredictions], axis=1
    )
    early_bits, late_bits = context_mixing._code_lengths(
        log_odds, np.array([2048, 64_000 + 2048])
    )
    assert (
        late_bits - 8 * 64_000 == pytest.approx(early_bits, rel=1e-4)
        and early_bits < 8 * 2048
    )


def test_score_depends_only_on_normalised_text(spark, predictors):
    texts = [None, "", " \n", "tamo ri", " TAMO\t\nri ", *map(prose, range(50))]
    docs = with_conflicting_columns(make_texts_df(spark, texts), "score", "bits")
    single_partition_rows = values(
        score_texts(docs.coalesce(1), predictors), "doc_id", "n_bytes", "score"
    )
    assert single_partition_rows == values(
        score_texts(docs.repartition(7), predictors), "doc_id", "n_bytes", "score"
    )
    sizes, scores = list(zip(*single_partition_rows))[1:]
    assert (
        sizes[:5] == (1, 1, 1, 8, 8)
        and len(set(scores[:3])) == len(set(scores[3:5])) == 1
        and max(scores) < 0
    )
