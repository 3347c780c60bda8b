"""Corpus table loaders and default settings shared by the queries and the pipeline."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from scorebook.llm.mixing import Mixture
from scorebook.llm.quality import fit_log_ratios
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.sources.dataset import read_all_columns, table_path
from scorebook.storage.files import HadoopFileSystem

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_SMALL_BYTES_PER_CORE = 32 << 20

# Default data mixture. Unlisted sources fall under the web domain, and unlisted languages get a weight of 1.
DOMAIN_SOURCES = {
    "reference": ["src8", "src9", "src10", "src11", "src12", "src13"],
    "forums": ["src14", "src15", "src16", "src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 45, "reference": 35, "forums": 20}
LANGUAGE_WEIGHTS = {"en": 50, "de": 18, "fr": 18, "es": 14}


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a full table, repartitioning it if it has only a few small files and would otherwise leave cores idle."""
    df = read_all_columns(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < cores
        and HadoopFileSystem(spark, path).size(path) < cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df


def with_label(docs: DataFrame, data_dir: str, label_column: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents with a non-null ``label_column`` in the ``labels`` table."""
    labels = read_all_columns(docs.sparkSession, data_dir, "labels").select(
        "doc_id", col(label_column).cast("int")
    )
    return docs.select("doc_id", "text").join(
        broadcast_materialized_if_small(labels.toDF("doc_id", "label").dropna()),
        "doc_id",
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit a log-ratio model that compares the documents labelled as high quality with all of ``docs``."""
    return fit_log_ratios(
        with_label(docs, data_dir, "quality").filter("label = 1"), docs
    )


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the test fold, the one of ``folds`` hash buckets that is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 2, lit(False))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def default_mixture(max_epochs: float) -> Mixture:
    """Build the default mixture as a hierarchy of domains, languages and equally weighted sources."""
    domain_weights = {(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()}
    language_weights = {
        (domain, lang): weight
        for domain in DOMAIN_WEIGHTS
        for lang, weight in LANGUAGE_WEIGHTS.items()
    }
    return Mixture(
        ("domain", "lang", "source"),
        domain_weights | language_weights,
        max_epochs=max_epochs,
    )
