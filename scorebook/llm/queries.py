"""Queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, size, xxhash64

from scorebook.llm import corpus
from scorebook.llm.context_mixing import fit_bit_predictors, score_texts
from scorebook.llm.embeddings import cluster_embeddings
from scorebook.llm.jaccard import cluster_by_jaccard
from scorebook.llm.mixing import mix_sources, word_count
from scorebook.llm.pieces import load_vocabulary
from scorebook.llm.quality import score_quality
from scorebook.llm.secret_scan import scan_secrets, train_forest
from scorebook.llm.sharding import write_shards
from scorebook.llm.starter_findings import generate_synthetic_findings
from scorebook.llm.tables import deduplicate_by_id
from scorebook.llm.tokenizer import encode
from scorebook.llm.toxicity import fit_toxicity, score_toxicity
from scorebook.llm.unigrams import unigram_scores
from scorebook.storage.scratch import new_scratch_path


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, based on similarity to documents labelled good."""
    docs = _read_documents(spark, data_dir)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(docs, corpus.fit_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate and near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return cluster_by_jaccard(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability with context-mixing and unigram models trained on six of seven folds."""
    docs = deduplicate_by_id(
        _read_documents(spark, data_dir).select("doc_id", "text"), "doc_id"
    )
    is_held_out = corpus.is_held_out(folds=7)
    train_df = docs.filter(~is_held_out)
    unigram_df = unigram_scores(docs, train_df)
    context_mixing_df = score_texts(docs, fit_bit_predictors(train_df)).select(
        "doc_id", "score", "bits_per_byte"
    )
    scores_df = unigram_df.join(context_mixing_df, "doc_id")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on confirmed positives from three of four folds.

    Labels of 0 are used only to estimate the class prior, never as negative training examples.
    """
    docs = _read_documents(spark, data_dir)
    is_held_out = corpus.is_held_out(folds=4)
    train_df = docs.filter(~is_held_out)
    labelled_df = corpus.with_label(train_df, data_dir, "toxic")
    text_labels_df = labelled_df.groupBy(xxhash64("text")).agg(
        bool_or(col("label") == 1).alias("is_toxic")
    )
    n_toxic, n_labelled = text_labels_df.agg(count_if("is_toxic"), count("*")).first()
    model = fit_toxicity(
        labelled_df.filter("label = 1"),
        train_df,
        prior=(n_toxic + 0.1) / (n_labelled + 1),
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential locations and redacted text, using ``source`` as the file path."""
    scanned_df = scan_secrets(
        _read_documents(spark, data_dir),
        train_forest(generate_synthetic_findings(spark)),
        path="source",
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("findings").alias("n_secrets"),
        "findings",
        "redacted_text",
    )


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = 16 << 20
) -> DataFrame:
    """Write documents to shards of at most ``max_bytes`` of text and read back their shard assignments."""
    sharded_df = write_shards(
        _read_documents(spark, data_dir), new_scratch_path(spark, "shards"), max_bytes
    )
    return sharded_df.select(
        "doc_id", "shard_id", "depth", "n_bytes", "shard_bytes", "oversized"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mixture with the corpus's word count, upsampling scarce sources for up to two epochs."""
    docs = corpus.with_domain(_read_documents(spark, data_dir))
    mixture_df = mix_sources(docs, corpus.default_mixture(max_epochs=2), word_count())
    return mixture_df.select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens", "leaf_quota"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return encode(_read_documents(spark, data_dir), load_vocabulary(model))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return cluster_embeddings(
        corpus.load_corpus_table(spark, data_dir, "embeddings"), group="label"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.load_corpus_table(spark, data_dir, "documents")
