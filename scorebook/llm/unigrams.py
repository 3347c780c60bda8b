"""A unigram model with exact counts and add-one smoothing, used as a baseline for other language models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    octet_length,
)

from scorebook.functions.columns import column
from scorebook.llm import arrays
from scorebook.llm.batches import Columns, map_texts, sanitize_text
from scorebook.llm.tables import frequent_word_filter, deduplicate_by_id
from scorebook.storage.scratch import scratch_tables, write_and_read


def unigram_scores(
    df: DataFrame,
    train_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document: its integer id, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are a text's ASCII-lowercased words plus one end-of-text token. A token that occurs c times in
    ``train_df``, with N tokens in total and vocabulary size V, adds log10((c + 1) / (N + V + 1)) to the
    score and is known if c > 0. The most frequent words, up to ``broadcast_bytes``, are broadcast and
    the rest are looked up with a join, so the vocabulary can be any size.

    Null and blank texts contain only the end-of-text token. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. If ``train_df`` is empty, all scores are 0.
    """
    texts_df = deduplicate_by_id(
        df.select(column(id_col).cast("long").alias("id"), sanitize_text(text_col)),
        "id",
    )
    with scratch_tables(df.sparkSession) as materialize:
        partial_counts_df = map_texts(
            train_df.select(sanitize_text(text_col)),
            _count_tokens,
            "word string, n long",
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        total_tokens, vocabulary_size = counts_df.agg(
            coalesce(F.sum("n"), lit(0)), count("*")
        ).first()
        is_frequent = frequent_word_filter(
            counts_df, octet_length("word") + 12, broadcast_bytes
        )
        frequent_bc = df.sparkSession.sparkContext.broadcast(
            counts_df.filter(is_frequent).toArrow().combine_chunks()
        )

        schema = "id long, n_tokens long, n_known long, logs double, rare array<string>"
        partial_df = materialize(
            map_texts(
                texts_df,
                lambda chunk: _lookup_frequent_tokens(chunk, frequent_bc.value),
                schema,
            )
        )
        rare_df = partial_df.select("id", explode("rare").alias("word")).join(
            counts_df.filter(~is_frequent), "word"
        )
        combined_df = partial_df.drop("rare").union(
            rare_df.select("id", lit(0), lit(1), log10(col("n") + 1))
        )
        # Sum as decimals so the result does not depend on row order.
        log_count_sum = F.sum(col("logs").cast("decimal(28, 14)")).cast("double")
        scores_df = combined_df.groupBy(col("id").alias(id_col)).agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - F.sum("n_tokens") * math.log10(total_tokens + vocabulary_size + 1)
            ).alias("base_score"),
        )
        return write_and_read(scores_df)


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split each text into ASCII-lowercased words and add an empty string as its end-of-text token."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        np.concatenate([words.ids, np.full(len(texts), len(words.vocabulary))]),
        np.concatenate([words.rows, np.arange(len(texts))]),
        words.per_text + 1,
    )


def _count_tokens(chunk: pa.RecordBatch) -> Iterator[Columns]:
    tokens = _tokenize(chunk["text"])
    yield tokens.vocabulary, np.bincount(tokens.ids)


def _lookup_frequent_tokens(
    chunk: pa.RecordBatch, frequent_counts: pa.Table
) -> Iterator[Columns]:
    tokens = _tokenize(chunk["text"])
    # Build the hash table on the chunk's smaller vocabulary. Frequent words missing from it map to an extra slot.
    counts = np.zeros(len(tokens.vocabulary) + 1, np.int64)
    counts[arrays.lookup_indices(frequent_counts["word"], tokens.vocabulary)] = (
        frequent_counts["n"].to_numpy()
    )
    log_count_sums = np.bincount(tokens.rows, np.log10(counts + 1)[tokens.ids])
    rare_idx = np.flatnonzero((counts == 0)[tokens.ids])
    rare_idx = rare_idx[np.argsort(tokens.rows[rare_idx], kind="stable")]
    n_rare = np.bincount(tokens.rows[rare_idx], minlength=len(chunk))
    rare_words = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(n_rare), tokens.vocabulary.take(tokens.ids[rare_idx])
    )
    yield chunk[
        "id"
    ], tokens.per_text, tokens.per_text - n_rare, log_count_sums, rare_words
