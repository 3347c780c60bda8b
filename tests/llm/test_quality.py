"""Test text quality metrics against SQL and hand-computed values, and the likelihood ratio on synthetic junk text."""

import numpy as np
import pytest

from scorebook.llm.quality import fit_log_ratios, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    get_executed_plan,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_table, create_df, values

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL = np.zeros(16)
CLEAN_TEXTS = [prose(seed, 200) for seed in range(300)]
# Synthetic corruptions: menu-style separators, all caps and symbol spam.
JUNK_TEXTS = [
    corrupt(prose(seed, 200))
    for seed in range(1000, 1010)
    for corrupt in (
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
    )
]


def test_metrics_match_sql_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x y z " * 40,
        prose(1, 400_000),
        prose(2) + "\nend\n" * 3,
        prose(2).replace(" ", "\n"),
    ]
    docs = make_texts_df(spark, texts * 2).coalesce(2)
    metrics_df = score_quality(docs, NEUTRAL).select("doc_id", *MEASURES)
    assert_same_table(metrics_df.toArrow(), run_reference_sql("text_measures", docs))


def test_metrics_match_expected_values(spark):
    scores_df = score_quality(
        make_texts_df(spark, ["a b c é#\n\na b c\n\na b c\nA b c"]), NEUTRAL
    )
    assert values(scores_df, *MEASURES) == [(13, 14, 1, 1, 9, True)]


def test_thresholds_are_inclusive(spark):
    def make_text(n_repeated, n_unique):
        phrase = " ".join(f"r{i}" for i in range(n_repeated))
        return " ".join([phrase, *(f"u{i}" for i in range(n_unique)), phrase])

    docs = make_texts_df(
        spark,
        [make_text(0, 49), make_text(0, 50), make_text(13, 26), make_text(13, 25)],
    )
    assert values(
        score_quality(docs, NEUTRAL, min_log_ratio=0.0).filter("kept"), "doc_id"
    ) == [1, 2]


def test_drops_junk_and_keeps_clean_texts_outside_trusted_set(spark):
    docs = make_texts_df(spark, CLEAN_TEXTS + JUNK_TEXTS)
    log_ratios = fit_log_ratios(docs.filter("doc_id < 150"), docs)
    assert values(score_quality(docs, log_ratios).filter("kept"), "doc_id") == list(
        range(len(CLEAN_TEXTS))
    )
    assert (
        log_ratios.tolist()
        == fit_log_ratios(
            docs.filter("doc_id < 150").coalesce(1), docs.repartition(3)
        ).tolist()
    )


def test_score_is_normalised_by_length(spark):
    docs = make_texts_df(spark, ["ab " * 1000, "ab " * 100_000, None])
    scores = dict(
        values(score_quality(docs, np.arange(1.0, 17.0)), "doc_id", "log_ratio")
    )
    assert (
        scores[0] == pytest.approx(scores[1], rel=0.01)
        and scores[0] >= 1
        and scores[2] == 0
    )


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    empty_df = make_texts_df(spark, [])
    assert fit_log_ratios(
        empty_df, make_texts_df(spark, EDGE_CASE_TEXTS), buckets=8
    ) == pytest.approx(np.zeros(8))
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = create_df(
        spark,
        [(None, CLEAN_TEXTS[0]), (1, None), (1, None)],
        "doc_id bigint, text string",
    )
    scores_df = score_quality(
        with_conflicting_columns(docs, "kept", "n_words"), NEUTRAL
    )
    assert values(scores_df, "doc_id", "n_words", "kept") == [
        (None, 200, True),
        (1, 0, False),
        (1, 0, False),
    ]
    assert "odd.name" in scores_df.columns
    assert (
        "Exchange" not in get_executed_plan(scores_df)
        and get_executed_plan(scores_df).count("ArrowEvalPython") == 1
    )
