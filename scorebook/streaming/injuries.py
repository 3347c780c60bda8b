"""Incrementally update the injury table by team and season as reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, pmod, struct, xxhash64

from scorebook.baseball import FIRST_INJURY_SEASON, INJURY_COLUMNS
from scorebook.operators.further_fields import FIELD_COLUMNS, promote_fields
from scorebook.operators.joins import (
    broadcast_if_small,
    null_safe_semi_join,
    null_safe_anti_join,
)
from scorebook.session import run_concurrently
from scorebook.sources.dataset import build_schema
from scorebook.sources.injury_reports import (
    injury_records,
    is_corrupt,
    get_expected_versions,
)
from scorebook.storage.merge import (
    insert_new_keys,
    find_matching_partitions,
    replace_keys,
)
from scorebook.storage.scratch import checkpoint
from scorebook.storage.table import Batch
from scorebook.streaming.runner import run_available_now
from scorebook.warehouse import Warehouse

_PROVENANCE_COLUMNS = {
    "payload_id": "bigint",
    "report_season": "bigint",
    "team": "string",
    "version": "string",
    "shard": "string",
}


class StreamingInjuries:
    """Maintains the latest valid report for each team and season, among the versions listed in the tokens.

    A batch rewrites only the shards for its own teams and seasons. Raising ``shards_per_season`` makes
    small batches cheaper and large ones slower; the value may change between runs. A report that arrives
    before its version token is staged in ``pending_injury_payloads`` until a run's tokens include it.
    """

    def __init__(
        self, warehouse: Warehouse, tokens: DataFrame, shards_per_season: int = 4
    ):
        self._table = warehouse.table("live_injuries", partition_by="shard")
        self._table.create(build_schema({**_PROVENANCE_COLUMNS, **INJURY_COLUMNS}))
        self._quarantine = warehouse.quarantine("injury_payloads")
        self._pending = warehouse.table(
            "pending_injury_payloads", partition_by="season"
        )
        self._announced = broadcast_if_small(get_expected_versions(tokens))
        self._shard = concat_ws(
            "-", "report_season", pmod(xxhash64("team"), shards_per_season)
        )

    def read(self) -> DataFrame:
        """Return the current injuries, excluding null-season placeholders that record an empty report's version."""
        return self._table.read().filter(col("season").isNotNull())

    def follow(self, payloads: DataFrame) -> None:
        """Ingest pending reports that now have a version token, then process newly arrived reports."""
        ready_df = (
            null_safe_semi_join(self._pending.read(), self._announced)
            if self._pending.has_files()
            else None
        )
        if ready_df is not None and not ready_df.isEmpty():
            self._take_in(ready_df)
            replace_keys(
                self._pending,
                ready_df.select("season", "payload_id"),
                ready_df.limit(0),
            )
        in_scope_df = payloads.filter(col("season") >= FIRST_INJURY_SEASON)
        run_available_now(in_scope_df, self._table, "live_injuries", self._apply)

    def _apply(self, payloads: DataFrame, batch: Batch) -> None:
        run_concurrently(
            self._table.spark,
            lambda: self._pending.append(
                null_safe_anti_join(payloads, self._announced), batch=batch
            ),
            lambda: self._take_in(null_safe_semi_join(payloads, self._announced)),
        )
        self._pending.compact()
        self._quarantine.compact()

    def _take_in(self, payloads: DataFrame) -> None:
        """Store or quarantine reports that have a version token. This operation is idempotent."""
        records = checkpoint(injury_records(payloads).withColumn("shard", self._shard))
        corrupt_df = (
            records.filter(is_corrupt())
            .groupBy("payload_id")
            .agg(F.min("reason").alias("reason"))
        )
        run_concurrently(
            self._table.spark,
            lambda: insert_new_keys(
                self._quarantine,
                checkpoint(payloads.join(corrupt_df, "payload_id")),
                ["payload_id"],
            ),
            lambda: self._keep_newest(records, corrupt_df),
        )

    def _keep_newest(self, records: DataFrame, corrupt_df: DataFrame) -> None:
        shards = find_matching_partitions(
            self._table, records.select("report_season", "team")
        )
        source_df = promote_fields(
            records.select(*_PROVENANCE_COLUMNS, *INJURY_COLUMNS, *FIELD_COLUMNS)
        )
        valid_df = source_df.join(corrupt_df, "payload_id", "left_anti")
        existing_df = self._table.read(shards).join(
            records.select("payload_id").distinct(), "payload_id", "left_anti"
        )
        candidates_df = existing_df.unionByName(valid_df, allowMissingColumns=True)
        latest_payload_id = F.max(struct("version", "payload_id"))["payload_id"]
        latest_ids = candidates_df.groupBy("report_season", "team").agg(
            latest_payload_id.alias("payload_id")
        )
        latest_df = candidates_df.join(latest_ids, "payload_id", "left_semi")
        self._table.rewrite_partitions(shards, latest_df, add_columns=True)
