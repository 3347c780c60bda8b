"""Load pitches from raw CSV exports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from scorebook.baseball import PITCH_COLUMNS, PITCH_KEY, has_complete_key
from scorebook.functions.columns import column
from scorebook.operators.further_fields import AS_TEXT, FurtherTypes, promote_fields
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.keys import latest_per_key
from scorebook.plans.loading.days import filter_to_unloaded_days
from scorebook.sources.exports import EXPORT_TYPES, export_records
from scorebook.storage.merge import insert_new_keys
from scorebook.storage.scratch import checkpoint
from scorebook.storage.table import Table
from scorebook.warehouse import Warehouse


def load_exports(
    warehouse: Warehouse, files: DataFrame, field_types: FurtherTypes = AS_TEXT
) -> Table:
    """Append valid export records to ``exported_pitches``, skipping files that are already loaded."""
    table = warehouse.table("exported_pitches", partition_by="game_date")
    records = _parse_and_quarantine(warehouse, files, table, field_types)
    table.create(records.schema)
    insert_new_keys(table, records, ["file_id"])
    return table


def backfill_exports(
    warehouse: Warehouse,
    files: DataFrame,
    add_columns: bool = False,
    field_types: FurtherTypes = AS_TEXT,
) -> bool:
    """Append export rows for days missing from the pitch table. Returns whether any rows were written.

    Exports have more columns than the feed. If the table lacks them, the write is rejected unless
    ``add_columns`` enables schema evolution.
    """
    records = _parse_and_quarantine(warehouse, files, warehouse.pitches, field_types)
    dated_records = records.filter(col("game_date").isNotNull()).drop("file_id")
    return warehouse.pitches.append(
        filter_to_unloaded_days(dated_records, warehouse.pitches), add_columns
    )


def recover_pitches(warehouse: Warehouse, files: DataFrame) -> None:
    """Insert pitches missing from existing games, taking one row per pitch from the latest export that contains it.

    Only dates on which the game is already stored receive rows, since a single row on an unloaded day
    would make backfills skip it. Rows include all of the table's columns; no new columns are added.
    """
    records = _parse_and_quarantine(warehouse, files, warehouse.pitches)
    target_columns = {name.lower() for name in warehouse.pitches.schema.names}
    common_columns = [
        column(name) for name in records.columns if name in target_columns
    ]
    valid_records = records.filter(has_complete_key() & col("game_date").isNotNull())
    ranked = valid_records.select(
        *common_columns,
        struct("file_id", to_json(struct(*common_columns))).alias("_rank")
    )
    latest_records = latest_per_key(ranked, PITCH_KEY, ["_rank"]).drop("_rank")
    existing_games = broadcast_if_small(
        warehouse.pitches.read().select("game_pk", "game_date").distinct()
    )
    matched_records = latest_records.join(
        existing_games, existing_games.columns, "left_semi"
    )
    insert_new_keys(warehouse.pitches, checkpoint(matched_records), PITCH_KEY)


def _parse_and_quarantine(
    warehouse: Warehouse,
    files: DataFrame,
    target: Table,
    field_types: FurtherTypes = AS_TEXT,
) -> DataFrame:
    """Parse the exports once, quarantine records that are invalid for the ``target`` schema, and return the valid ones."""
    if target.exists():
        field_types = field_types.as_stored_in(
            target.schema, ["file_id", *PITCH_COLUMNS]
        )
    records = checkpoint(export_records(files, field_types))
    invalid_records = records.filter(col("reason").isNotNull()).select(
        "file_id", "raw_text", "reason"
    )
    insert_new_keys(
        warehouse.quarantine("export_records"), invalid_records, ["file_id"]
    )
    if not field_types.infer:
        field_types = replace(
            field_types, declared={**EXPORT_TYPES, **field_types.declared}
        )
    return promote_fields(
        records.filter(col("reason").isNull()).drop("raw_text", "reason"), field_types
    )
