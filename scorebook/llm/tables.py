"""DataFrame helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from scorebook.functions.columns import column
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.session import temporary_settings
from scorebook.storage.scratch import checkpoint

_MAX_HASH = 2**63 - 1
_DISTRIBUTED_ARROW_CONF = {
    "spark.sql.execution.arrow.localRelationThreshold": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4000",
}


def arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping the data in small record batches until tasks read it.

    By default, Spark would embed the data in the query plan as one object per row and copy it at each planning step.
    """
    with temporary_settings(spark, _DISTRIBUTED_ARROW_CONF):
        return spark.createDataFrame(table)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row that sorts first as JSON.

    Only the ids are shuffled to detect duplicates; full rows are shuffled only for duplicated ids.
    """
    key = column(id_column)
    df = df.filter(key.isNotNull())
    duplicate_ids_df = checkpoint(
        df.groupBy(key.alias("id"))
        .count()
        .filter("count > 1")
        .select(col("id").alias(id_column))
    )
    if duplicate_ids_df.isEmpty():
        return df
    duplicate_ids_df = broadcast_materialized_if_small(duplicate_ids_df)
    row_struct = struct(*map(column, df.columns))
    first_row = min_by(row_struct, to_json(row_struct)).alias("row")
    deduplicated_df = (
        df.join(duplicate_ids_df, id_column, "left_semi")
        .groupBy(key.alias("id"))
        .agg(first_row)
        .select("row.*")
    )
    return deduplicated_df.unionByName(
        df.join(duplicate_ids_df, id_column, "left_anti")
    )


def distinct_sample(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest hashes, regardless of row order or partitioning."""
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *map(column, df.columns)), 1)
    hashes_df = checkpoint(df.select(row_hash.alias("draw")).distinct())
    # Prefilter so that only the smallest hashes reach the single task that sorts them.
    prefilter_bound = min(
        _MAX_HASH, _MAX_HASH // max(hashes_df.count(), 1) * (2 * sample_size + 100)
    )
    cutoff_hash = (
        hashes_df.filter(col("draw") <= prefilter_bound)
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(row_hash <= lit(cutoff_hash)).distinct()


def frequent_word_filter(
    counts_df: DataFrame, row_bytes: Column, max_bytes: int
) -> Column:
    """Return a predicate on ``n`` that selects the most frequent words in ``counts_df``, up to ``max_bytes`` in total.

    The selected words can be broadcast at any corpus size. They include the hot keys, which avoids skew
    when joining on the remaining words.
    """
    frequency_bucket = floor(log2("n") * 8)
    total_bytes = 0
    for bucket, bucket_bytes in sorted(
        counts_df.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(),
        reverse=True,
    ):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            return frequency_bucket > bucket
    return lit(True)
