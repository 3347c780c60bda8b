"""Test the secret scanner on hand-written examples and held-out findings. All credentials here are fake."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat

from scorebook.llm.secret_scan import scan_secrets, train_forest
from scorebook.llm.starter_findings import generate_synthetic_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, values

# Fake credentials for testing.
HEX = "9f3b1c7de2a04586b1d97c03e5a8f6124b7d0c9e"
CLOUD_KEY = "AKIA" + "Q7ZL2XW9RT4MB6VK"
FINDING_COLUMNS = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_benign_candidates(spark, forest):
    expected_redactions = {
        f'é😀 token = "{HEX}" and {CLOUD_KEY}.': 'é😀 token = "[SECRET]" and [SECRET].',
        CLOUD_KEY: "[SECRET]",
        f"only letters in {re.sub('[0-9]', 'E', CLOUD_KEY)} here": "only letters in [SECRET] here",
        f"S3_BACKUP_BUCKET_PASSWORD={HEX[:18]}\nnext": "S3_BACKUP_BUCKET_PASSWORD=[SECRET]\nnext",
        f"see url=https://a.test/x?api_key={HEX}&page=2": "see url=https://a.test/x?api_key=[SECRET]&page=2",
    }
    benign_texts = [
        f'commit = "{HEX}"',
        f"fixed in {HEX} yesterday",
        "password = your_password_here",
        "token: ${ACCESS_TOKEN}",
        "password=[SECRET]",
        "call sk_model_version_update first",
        "order 4929105512349876 went to someone.12@mail7.example.com",
        "SPDX-License-Identifier: GPL-3.0-only",
    ]
    scanned_df = scan_secrets(
        make_texts_df(spark, [*expected_redactions, *benign_texts]), forest
    )
    rows = scanned_df.orderBy("doc_id").collect()
    assert [row.redacted_text for row in rows] == [
        *expected_redactions.values(),
        *benign_texts,
    ]
    assert all(row.n_candidates for row in rows)
    assert [
        rows[0].text[start : start + length] for start, length, _ in rows[0].findings
    ] == [HEX, CLOUD_KEY]
    assert not re.search("Python|Arrow|Exchange|UDF", get_executed_plan(scanned_df))


def test_classifies_held_out_findings_accurately(spark, forest):
    held_out_df = generate_synthetic_findings(spark, draws=40, seed=1).withColumn(
        "text", concat("before", "value", "after")
    )
    scanned_df = scan_secrets(held_out_df, forest, path="path")
    detection_rates = dict(
        values(
            scanned_df.groupBy("is_secret").agg(
                avg((F.size("findings") > 0).cast("int"))
            )
        )
    )
    assert detection_rates[True] > 0.97 and detection_rates[False] < 0.02


def test_synthetic_findings_are_not_inlined_in_query_plan(spark):
    findings_df = generate_synthetic_findings(spark)
    assert len(get_executed_plan(findings_df)) < 1000
    assert (
        findings_df.count() == 4800
        and findings_df.dtypes == create_df(spark, [], FINDING_COLUMNS).dtypes
    )


def test_reports_correct_secret_offsets_in_long_text(spark, forest):
    text = "".join(f"{prose(seed, seed % 300)} {CLOUD_KEY} " for seed in range(1500))
    row = scan_secrets(make_texts_df(spark, [text + "a." * 100_000]), forest).first()
    assert [start for start, _, _ in row.findings] == [
        match.start() for match in re.finditer(CLOUD_KEY, text)
    ]
    assert row.redacted_text == row.text.replace(CLOUD_KEY, "[SECRET]")


def test_edge_case_rows_pass_through_unchanged(spark, forest):
    docs = create_df(
        spark,
        [(text, None) for text in EDGE_CASE_TEXTS * 2],
        "text string, path string",
    )
    rows = scan_secrets(
        with_conflicting_columns(docs, "findings", "redacted_text"), forest, path="path"
    ).collect()
    assert [row.redacted_text for row in rows] == EDGE_CASE_TEXTS * 2
    assert all((row.findings, row.n_candidates) == ([], 0) for row in rows)
    assert scan_secrets(docs.limit(0), forest).collect() == []


def test_forest_trained_on_custom_labels_can_classify_by_path(spark):
    path_labels = [("tests/a.py", False), ("deploy/.env", True), (None, None)]
    train_rows = [
        (f"{HEX[:size]}", "token=", None, *path_label)
        for size in range(10, 40)
        for path_label in path_labels
    ]
    custom_forest = train_forest(create_df(spark, train_rows, FINDING_COLUMNS), trees=1)
    docs = create_df(
        spark,
        [(f"token={HEX}", path) for path in ("specs/b.rb", "config.yml")],
        "text string, path string",
    )
    assert values(
        scan_secrets(docs, custom_forest, path="path").filter("size(findings) > 0"),
        "path",
    ) == ["config.yml"]


def test_untrained_forest_flags_every_candidate_as_secret(spark):
    untrained_forest = train_forest(create_df(spark, [], FINDING_COLUMNS))
    scanned_df = scan_secrets(
        make_texts_df(spark, [f"commit {HEX}"]), untrained_forest, threshold=1.0
    )
    assert values(scanned_df, "redacted_text") == ["commit [SECRET]"]
