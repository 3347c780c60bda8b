"""Apply vectorized functions to a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.functions.columns import column

CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTERS_PER_BLOCK = 4096

Columns = Sequence[np.ndarray | pa.Array]


def sanitize_text(text_col: str) -> Column:
    """Alias a column as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit(""))).alias(
        "text"
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch may reach 64 MB, and the JVM and Python worker each hold several off-heap copies.
    The setting must remain in place because Spark only reads it at execution time.
    """
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * CHUNK_BYTES)
    return rows


def chunk_slices(row_sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group consecutive rows into chunks of about ``chunk_bytes``. Rows are never split."""
    total_bytes = row_sizes.sum() + len(row_sizes)
    split_points = np.searchsorted(
        np.cumsum(row_sizes + 1),
        np.linspace(0, total_bytes, round(total_bytes / chunk_bytes) + 1)[1:-1],
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(row_sizes)])
        if start < stop
    ]


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield sequences of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(rows).mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``map_batches`` on chunks of rows sized by the byte length of their ``text`` column."""
    return map_batches(
        rows,
        lambda batch: chain.from_iterable(map(func, _split_batch(batch, chunk_bytes))),
        schema,
    )


def with_text_columns(
    docs: DataFrame, text_col: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each text, replacing existing columns of the same name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch({"text": texts}))
        output_batches = [
            pa.record_batch(list(func(chunk["text"])), schema=arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    result_struct = compute_columns(sanitize_text(text_col))
    return limit_arrow_batch_size(docs).withColumns(
        {name: result_struct[name] for name in spark_schema.names}
    )


def count_buckets(
    docs: DataFrame,
    text_col: str,
    bucket_fn: Callable[[pa.Array], Iterable[np.ndarray]],
    num_buckets: int,
) -> np.ndarray:
    """Count how often ``bucket_fn`` emits each bucket index below ``num_buckets``, across all texts.

    Each task accumulates partial counts in one array, and the arrays are summed by block in a shuffle.
    The driver therefore collects only ``num_buckets`` counters, regardless of the number of tasks.
    """
    schema = "block int, counters binary"
    shape = (-(-num_buckets // _COUNTERS_PER_BLOCK), _COUNTERS_PER_BLOCK)

    def serialize_blocks(
        blocks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, counters in blocks:
            if max_count := counters.max():
                payload = counters.astype(np.min_scalar_type(max_count)).tobytes()
                yield pa.record_batch(
                    {"block": pa.array([block_id], pa.int32()), "counters": [payload]}
                )

    def deserialize_block(counters: bytes) -> np.ndarray:
        return np.frombuffer(
            counters, f"u{len(counters) // _COUNTERS_PER_BLOCK}"
        ).astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use 32-bit counters to fit in the CPU cache, and flush them before they can overflow.
        counters, total = np.zeros(shape, np.uint32), 0
        for bucket_ids in (
            bucket_ids
            for batch in batches
            for chunk in _split_batch(batch)
            for bucket_ids in bucket_fn(chunk["text"])
        ):
            if total + len(bucket_ids) >= 2**32:
                yield from serialize_blocks(enumerate(counters))
                counters[:], total = 0, 0
            np.add.at(counters.reshape(-1), bucket_ids, np.uint32(1))
            total += len(bucket_ids)
        yield from serialize_blocks(enumerate(counters))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block_id, counters in zip(
                batch["block"].to_pylist(), batch["counters"]
            ):
                sums[block_id] = sums.get(block_id, 0) + deserialize_block(
                    counters.as_py()
                )
        yield from serialize_blocks(sums.items())

    texts_df = limit_arrow_batch_size(docs).select(sanitize_text(text_col))
    blocks_df = (
        texts_df.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    totals = np.zeros(shape, np.int64)
    for block_id, counters in blocks_df.collect():
        totals[block_id] = deserialize_block(counters)
    return totals.reshape(-1)[:num_buckets]


def _split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> list[pa.RecordBatch]:
    return [
        batch[row_slice]
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        )
    ]
