"""Rebuild the injury table from the report versions announced for a run date."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, collect_set, count_if, lit

from scorebook.baseball import FIRST_INJURY_SEASON, INJURY_COLUMNS, INJURY_KEY
from scorebook.operators.further_fields import (
    AS_TEXT,
    FIELD_COLUMNS,
    FurtherTypes,
    promote_fields,
)
from scorebook.operators.joins import (
    broadcast_materialized_if_small,
    null_safe_semi_join,
)
from scorebook.operators.keys import changed_keys
from scorebook.operators.schema import align_to_schema
from scorebook.session import run_concurrently
from scorebook.sources import injury_reports
from scorebook.sources.injury_reports import (
    get_announced_payloads,
    injury_records,
    is_corrupt,
    is_loaded,
)
from scorebook.storage.merge import insert_new_keys, replace_keys
from scorebook.storage.scratch import checkpoint
from scorebook.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Parsed report records for a run date. ``problems`` lists any validation errors that block the write."""

    records: DataFrame
    problems: list[str]


def read_snapshot(
    warehouse: Warehouse,
    tokens: DataFrame,
    payloads: DataFrame,
    run_date: date,
    field_types: FurtherTypes = AS_TEXT,
) -> Snapshot:
    """Parse and validate the announced reports. Corrupt payloads are listed in the ``damaged_payloads`` report."""
    records = checkpoint(
        injury_records(get_announced_payloads(payloads, tokens, run_date), field_types)
    )
    landed_seasons, valid_count, corrupt_count = records.agg(
        collect_set("report_season"), count_if(is_loaded()), count_if(is_corrupt())
    ).first()
    expected_seasons = range(FIRST_INJURY_SEASON, run_date.year + 1)
    errors = [
        f"no announced report of {season} has landed"
        for season in expected_seasons
        if season not in landed_seasons
    ]
    report = warehouse.report("damaged_payloads")
    if corrupt_count:
        corrupt_payloads = (
            records.filter(is_corrupt())
            .groupBy("payload_id", "report_season", "team", "reason")
            .count()
        )
        report.overwrite(corrupt_payloads.withColumn("run_date", lit(run_date)))
        errors.append(
            f"{corrupt_count} bodies or objects are malformed, see {report.path}"
        )
    elif report.has_files():
        report.clear()
    if not valid_count:
        errors.append("the reports hold no injuries")
    if errors:
        log.warning(
            "The injury reports of %s can't be used: %s", run_date, "; ".join(errors)
        )
    return Snapshot(records, errors)


def refresh(
    warehouse: Warehouse,
    tokens: DataFrame,
    payloads: DataFrame,
    run_date: date,
    field_types: FurtherTypes = AS_TEXT,
) -> list[str]:
    """Atomically overwrite the injury table. Returns any validation errors that prevented the write."""
    snapshot = read_snapshot(warehouse, tokens, payloads, run_date, field_types)
    if not snapshot.problems:
        warehouse.injuries.overwrite(_to_injury_rows(snapshot.records, field_types))
    return snapshot.problems


def refresh_with_quarantine(
    warehouse: Warehouse,
    tokens: DataFrame,
    payloads: DataFrame,
    run_date: date,
    field_types: FurtherTypes = AS_TEXT,
) -> DataFrame:
    """Write the valid records from corrupt reports and quarantine the invalid ones. Returns counts per payload.

    The result may be incomplete, so it is written to ``salvaged_injuries`` and the injury table is left unchanged.
    """
    announced_payloads = get_announced_payloads(payloads, tokens, run_date)
    records = checkpoint(injury_records(announced_payloads, field_types))
    corrupt_records = injury_reports.get_corrupt_records(records, announced_payloads)
    run_concurrently(
        warehouse.spark,
        lambda: insert_new_keys(
            warehouse.quarantine("injury_records"), corrupt_records, ["payload_id"]
        ),
        lambda: warehouse.table("salvaged_injuries", partition_by="season").overwrite(
            _to_injury_rows(records, field_types)
        ),
    )
    outcome = col("outcome")
    return records.groupBy("payload_id", col("report_season").alias("season")).agg(
        bool_and(outcome != injury_reports.UNREADABLE_REPORT).alias("readable"),
        count_if(is_loaded()).alias("loaded"),
        count_if(outcome == injury_reports.NO_SEASON).alias("dropped"),
        count_if(outcome == injury_reports.MALFORMED).alias("quarantined"),
    )


def merge_changes(
    warehouse: Warehouse, tokens: DataFrame, payloads: DataFrame, run_date: date
) -> DataFrame:
    """Diff the reports against the injury table, log and apply the changes, and return this run's change log.

    ``loaddate`` is excluded from the comparison, so seasons with no other changes are not rewritten.
    The table schema is preserved; new columns require a full refresh.
    """
    existing = warehouse.injuries.read()
    field_types = AS_TEXT.as_stored_in(existing.schema, INJURY_COLUMNS)
    snapshot = read_snapshot(warehouse, tokens, payloads, run_date, field_types)
    if snapshot.problems:
        existing = incoming = existing.limit(0)
    else:
        rows = _to_injury_rows(snapshot.records, field_types)
        incoming = align_to_schema(rows, existing.schema, add_columns=True).to(
            existing.schema
        )
    differences = changed_keys(
        existing.drop("loaddate"), incoming.drop("loaddate"), INJURY_KEY
    )
    changes = warehouse.log_changes("injury_changes", warehouse.injuries, differences)
    keys = changes.select(*INJURY_KEY)
    replace_keys(
        warehouse.injuries,
        keys,
        null_safe_semi_join(incoming, broadcast_materialized_if_small(keys)),
    )
    return changes


def _to_injury_rows(records: DataFrame, field_types: FurtherTypes) -> DataFrame:
    """Convert valid records to injury table rows, promoting each extra source field to a column."""
    return promote_fields(
        records.filter(is_loaded()).select(*INJURY_COLUMNS, *FIELD_COLUMNS), field_types
    )
