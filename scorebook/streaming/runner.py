"""Read a landing folder as a stream and apply its micro-batches to a table."""

from collections.abc import Callable, Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from scorebook.session import temporary_settings
from scorebook.sources.feed import read_feed_files
from scorebook.storage.files import HadoopFileSystem
from scorebook.storage.scratch import new_scratch_path
from scorebook.storage.table import Batch, Table

# Keep state that grows with key cardinality on disk, and upload only its changelog after each batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each shuffle partition has a state store that every batch must commit, regardless of its size.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}
# A query copies the session config at startup and must not pick up settings meant for another query.
_QUERY_START_LOCK = Lock()
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingFileStream(NamedTuple):
    """A stream of the CSV, JSON or Parquet files under ``folder`` that supports schema evolution.

    Spark fixes a stream's schema at startup, so only file paths are streamed. Each batch is then
    read with the columns in ``schema`` plus any others found in its files.
    """

    spark: SparkSession
    folder: str
    file_format: str
    schema: StructType
    files_per_batch: int = 10_000

    def listing(self) -> DataFrame:
        reader = (
            _file_reader(self.spark, self.files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        return reader.load(self.folder).select("path")

    def read(self, paths_df: DataFrame) -> DataFrame:
        paths = [row.path for row in paths_df.collect()]
        return read_feed_files(
            paths_df.sparkSession, paths, self.file_format, self.schema
        )


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, splitting a backlog into several batches."""
    return _file_reader(spark, files_per_batch).schema(schema).parquet(folder)


def run_available_now(
    stream: DataFrame | LandingFileStream,
    table: Table,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` on each available micro-batch of a stream that writes to ``table``, then stop.

    The checkpoint is stored under ``name`` in the table's folder, so the two share a lifecycle.
    After a restart, the last batch may be replayed with the same ``Batch`` identifier, which lets
    the table skip it. Small writes are compacted as they accumulate.
    """
    is_listing = isinstance(stream, LandingFileStream)
    source = stream.listing() if is_listing else stream

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            stream.read(batch_df) if is_listing else batch_df, Batch(name, batch_id)
        )
        table.compact()

    writer = (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{table.path}/streams/{name}")
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, temporary_settings(source.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    id_column: str,
    job: Callable[[DataFrame], None],
    num_buckets: int = 3,
) -> None:
    """Replay archived rows through a streaming job, for example to backfill a new table.

    Rows are hashed by ID into ``num_buckets`` groups of files, so they land unchanged but out of time order.
    The job runs after each bucket lands and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    df.withColumn("_wave", pmod(xxhash64(id_column), num_buckets)).write.partitionBy(
        "_wave"
    ).parquet(f"{folder}/held")
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(f"{folder}/landed")
    stream = read_landing_stream(spark, f"{folder}/landed", df.schema)
    for bucket in range(num_buckets):
        if fs.exists(f"{folder}/held/_wave={bucket}"):
            fs.move(f"{folder}/held/_wave={bucket}", f"{folder}/landed/{bucket}")
        job(stream)


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default, Spark skips files over a week older than the newest one, which could drop moved files.
    return spark.readStream.options(
        maxFileAge="36500d",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
