"""Test the pipeline and queries on a small corpus with known cases. The access key and junk text are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scorebook.llm import queries
from scorebook.llm.corpus import DOCUMENT_COLUMNS
from scorebook.llm.pieces import load_vocabulary
from scorebook.llm.tokenizer import decode
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, values

CLOUD_KEY = "AKIA" + "Q7ZL2XW9RT4MB6VK"
CLEAN_DOC_IDS = range(200)
WITH_KEY = 200
COPY = 201
NEAR_COPY = 202
JUNK = 203
ODD = 204


def make_document(doc_id, text):
    return (
        doc_id,
        text,
        "en",
        "src0" if doc_id in CLEAN_DOC_IDS[:180] else "src8",
        len(text or ""),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [prose(seed, 300) for seed in CLEAN_DOC_IDS]
    texts += [
        f"{prose(-1)} {CLOUD_KEY}",
        texts[0],
        f"{texts[1]} and more",
        prose(999).replace(" ", " | "),
        *EDGE_CASE_TEXTS,
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    labels = [(doc_id, 1, 0) for doc_id in CLEAN_DOC_IDS[::2]] + [
        (JUNK, 0, None),
        (ODD, None, 1),
    ]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_df(spark, rows, DOCUMENT_SCHEMA).toArrow(), path / "documents.parquet"
    )
    pq.write_table(
        create_df(spark, labels, "doc_id bigint, quality int, toxic int").toArrow(),
        path / "labels.parquet",
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, folder)
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df = stage_inputs
    assert all(docs.dtypes == raw_df.dtypes for docs in stage_inputs)
    assert values(filtered_df, "doc_id") == [*CLEAN_DOC_IDS, WITH_KEY, COPY, NEAR_COPY]
    assert values(deduplicated_df, "doc_id") == [*CLEAN_DOC_IDS, WITH_KEY]
    assert values(redacted_df.exceptAll(deduplicated_df)) == [
        make_document(WITH_KEY, f"{prose(-1)} [SECRET]")
    ]
    assert values(mixed_df.groupBy("source").count()) == [("src0", 140), ("src8", 21)]
    assert values(decode(tokens_df, load_vocabulary()), "doc_id", "text") == values(
        mixed_df, "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [None, 1001, 1001, 1002]),
        ("jaccard_join", [1001, 1002, 1003, 1004]),
        ("secret_scan", [None, 1001, 1001, 1002, 1003, 1004]),
        ("source_mixing", [None, 1001, 1001, 1002]),
        ("sentencepiece", [1001, 1002, 1003, 1004]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    long_text = " ".join(f"w{i}" for i in range(50_000))
    rows = [
        (None, prose(1), "de"),
        *[(1001, prose(2), None)] * 2,
        (1002, long_text, "en"),
        (1003, None),
        (1004, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        "kept",
        "label",
        "id",
        "findings",
        "domain",
        "epoch",
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, folder)
    assert values(result_df, "doc_id") == kept
    assert name == "sentencepiece" or result_df.columns == list(DOCUMENT_COLUMNS)
    assert stage(spark, docs.limit(0), folder).collect() == []


@pytest.mark.parametrize(
    "query, folds, columns",
    [
        (
            queries.language_model_scores,
            7,
            "n_tokens n_known train_tokens base_score score bits_per_byte",
        ),
        (queries.toxicity_scores, 4, "score predicted"),
    ],
)
def test_models_score_all_documents_and_flag_held_out_split(
    spark, folder, query, folds, columns
):
    scores_df = query(spark, folder)
    assert scores_df.columns == ["doc_id", "held_out", *columns.split()]
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % folds == 2)
        for doc_id in range(ODD + len(EDGE_CASE_TEXTS))
    ]
    assert values(scores_df.dropna(), "doc_id", "held_out") == expected
