"""Test token quotas against hand-computed values, and document sampling against a full sort of each leaf."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from scorebook.llm import mixing
from scorebook.llm.mixing import Mixture, allocate_leaf_quotas, mix_sources, word_count
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import create_df, values

LEVELS = ("domain", "lang", "source")
SUPPLIES = {
    ("web", "en", "a"): 100,
    ("web", "en", "b"): 5000,
    ("web", "de", "a"): 50,
    ("books", "en", "c"): 5000,
    ("books", None, "c"): 5000,
    ("spam", "en", "d"): 5000,
}
WEIGHTS = {("web",): 3, ("spam",): 0, ("books", None): 0.25}
DOCUMENT_COLUMNS = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    "budget, max_epochs, expected",
    [
        (80, 1, [15, 15, 30, 16, 4, 0]),
        (1000, 1, [100, 600, 50, 200, 50, 0]),
        (1000, 2.5, [250, 375, 125, 200, 50, 0]),
        (10_151, 1, [100, 5000, 50, 4001, 1000, 0]),
        (10**15, 1, [100, 5000, 50, 5000, 5000, 0]),
    ],
    ids=[
        "by weight",
        "siblings make up",
        "more epochs",
        "a domain runs dry",
        "all run dry",
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, budget, max_epochs, expected
):
    leaves_df = create_df(spark, SUPPLIES.items(), "path array<string>, tokens long")
    quotas = allocate_leaf_quotas(
        leaves_df, Mixture(LEVELS, WEIGHTS, max_epochs=max_epochs), budget
    ).collect()
    assert {tuple(row.path): row.quota for row in quotas} == dict(
        zip(SUPPLIES, expected)
    )


def test_fills_leaf_quotas_in_epoch_and_seeded_hash_order(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "_SEARCH_BITS", (2, 5, 64))
    sources = ["hot"] * 7 + ["rare", "other", None]
    docs = create_df(
        spark,
        [(n, prose(n, 1 + n % 23), sources[n % 10]) for n in range(1500)],
        DOCUMENT_COLUMNS,
    )
    mixed_rows = mix_sources(
        docs, Mixture(["source"], {("rare",): 2}, max_epochs=3), word_count(), seed=7
    ).collect()
    quotas = {row.source: row.leaf_quota for row in mixed_rows}

    candidates_df = docs.withColumn(
        "epoch", explode(lit([0, 1, 2]).cast("array<long>"))
    ).withColumn("n", word_count())
    expected, tokens_by_source = [], defaultdict(int)
    for row in candidates_df.orderBy(
        "epoch", xxhash64(xxhash64(lit(7), "doc_id", "text"), "epoch")
    ).collect():
        if tokens_by_source[row.source] < quotas[row.source]:
            tokens_by_source[row.source] += row.n
            expected.append((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert sum(quotas.values()) == sum(1 + n % 23 for n in range(1500))
    assert max(row.epoch for row in mixed_rows if row.source == "rare") == 2


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    rows = [
        *[(None, text, None) for text in EDGE_CASE_TEXTS[:3]],
        *[(None, prose(0, 100_000), None)] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_COLUMNS), "leaf", "quota", "epoch", "n_tokens"
    )
    mixed_df = mix_sources(docs, Mixture(["source"]), word_count(), budget=1)
    assert (
        values(mixed_df, "epoch", "n_tokens", "leaf_quota", "leaf", "quota")
        == [(0, 100_000, 1, "mine", "mine")] * 2
    )


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(
        create_df(spark, [], DOCUMENT_COLUMNS),
        Mixture(["source"]),
        word_count(),
        budget=10,
    ).isEmpty()
    with pytest.raises(ValueError):
        Mixture(["source"], {("a",): -1})
