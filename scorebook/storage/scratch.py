"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import temporary_settings
from scorebook.storage.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

CheckpointFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="scorebook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that later actions see the same data without recomputing it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but by writing to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, which repeated self-joins inflate until query
    planning stalls. Reading from files resets the estimate to the actual size.
    """
    return _through_files(
        rows, rows.sparkSession, new_scratch_path(rows.sparkSession, "rows")
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like ``write_and_read`` whose results are bound to ``spark`` and deleted on exit.

    Within the context, Spark also deletes each query's shuffle files as soon as the query ends, so a
    multi-step job needs only enough disk space for its largest step.
    """
    shared_folder = get_shared_folder(spark)
    with HadoopFileSystem(spark, shared_folder).temporary_folder(
        shared_folder
    ) as folder, temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        yield lambda rows: _through_files(rows, spark, f"{folder}/{uuid4().hex}")


def _through_files(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)
