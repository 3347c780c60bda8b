"""Catalog of a deployment's tables, stored under one root folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorebook.sources.dataset import table_path
from scorebook.storage.files import HadoopFileSystem
from scorebook.storage.scratch import new_scratch_path
from scorebook.storage.table import Table


class Warehouse:
    """Caches one ``Table`` per name under ``root``, so all steps of a run see the same versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def pitches(self) -> Table:
        return self.table("pitches", partition_by="game_date")

    @property
    def injuries(self) -> Table:
        return self.table("injuries", partition_by="season")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.root}/{name}", partition_by)
        return self._tables[name]

    def stored_tables(self) -> dict[str, Table]:
        """Return all data, quarantine and report tables, keyed by SQL name, such as ``quarantine_feed_rows``."""
        fs = HadoopFileSystem(self.spark, self.root)
        candidate_names = [
            prefix + name
            for prefix in ("quarantine/", "reports/", "")
            for name in fs.names(f"{self.root}/{prefix}")
        ]
        table_names = [
            name
            for name in candidate_names
            if fs.exists(f"{self.root}/{name}/manifests")
        ]
        return {
            name.replace("/", "_"): self.table(name)
            for name in table_names
            if self.table(name).exists()
        }

    def with_pitches(self, data_dir: str) -> "Warehouse":
        """Initialize the pitch table as a clone of the one in ``data_dir``. The source is never modified."""
        self.pitches.clone_from(table_path(data_dir, "pitches"))
        return self

    def with_injuries(self, data_dir: str) -> "Warehouse":
        """Initialize the injury table as a clone of the one in ``data_dir``. The source is never modified."""
        self.injuries.clone_from(table_path(data_dir, "injuries"))
        return self

    def quarantine(self, name: str) -> Table:
        """Return the table of a job's rejected input records, each with a ``reason``."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> Table:
        """Return the table of a job's latest results. Earlier table versions hold the results of previous runs."""
        return self.table(f"reports/{name}")

    def publish(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a report and read it back, so that downstream actions don't recompute it."""
        self.report(name).overwrite(report_df)
        return self.report(name).read()

    def log_changes(self, name: str, table: Table, changes_df: DataFrame) -> DataFrame:
        """Record pending changes to ``table`` in a change log report, and return the stored entries.

        Entries are tagged with the ``table_version`` before the change. Entries from earlier runs are
        preserved; only a retry at the same version overwrites the previous attempt.
        """
        log_table = self.table(f"reports/{name}", partition_by="table_version")
        versioned_df = changes_df.withColumn(
            "table_version", lit(table.version).cast("bigint")
        )
        log_table.rewrite_partitions([table.version], versioned_df, add_columns=True)
        return (
            log_table.read()
            .filter(col("table_version") == table.version)
            .drop("table_version")
        )
