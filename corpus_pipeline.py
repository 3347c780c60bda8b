"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return the five columns of ``documents``; extra columns are dropped regardless of name. Every stage
processes the full text of each document and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from scorebook.llm import corpus
from scorebook.llm.corpus import DOCUMENT_COLUMNS
from scorebook.llm.jaccard import drop_near_duplicates
from scorebook.llm.mixing import mix_sources, word_count
from scorebook.llm.pieces import load_vocabulary
from scorebook.llm.quality import score_quality
from scorebook.llm.secret_scan import scan_secrets, train_forest
from scorebook.llm.starter_findings import generate_synthetic_findings
from scorebook.llm.tokenizer import encode
from scorebook.storage.scratch import write_and_read

# Fraction of input words to sample. The remainder leaves headroom for the mixture weights to take effect.
MIX_BUDGET_FRACTION = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or unlike the positive examples in ``labels``.

    Null and empty texts are dropped. Nulls in other columns are ignored, and duplicate rows get the same result.
    """
    return (
        score_quality(docs, corpus.fit_quality_model(docs, sf_dir))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Rows with a null id are dropped, and one row is kept per id. Texts without words never match as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected rows. All rows and nulls are preserved."""
    scanned_df = scan_secrets(
        docs, train_forest(generate_synthetic_findings(spark)), path="source"
    )
    n_chars = when(size("findings") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    return scanned_df.withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains, languages and sources that exceed their target weight, without replacement.

    Texts without words are dropped. A null language or source is its own group. Identical rows are sampled together.
    """
    mixture = corpus.default_mixture(max_epochs=1)
    return mix_sources(
        corpus.with_domain(docs), mixture, word_count(), share=MIX_BUDGET_FRACTION
    ).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of SentencePiece ids per ``doc_id``, verified by decoding. Null and empty texts have no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = corpus.load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir))
    return docs
