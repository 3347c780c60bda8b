"""Load yesterday's pitches, rebuild the injury table, then audit both."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scorebook.baseball import INJURY_COLUMNS, PITCH_COLUMNS
from scorebook.operators.further_fields import AS_TEXT, FurtherTypes
from scorebook.plans.audits.gate import EMPTY_REGISTRY, AuditRegistry, run_quality_gate
from scorebook.plans.injuries.refresh import refresh
from scorebook.plans.loading.days import is_day_loaded, load_day
from scorebook.sources.dataset import (
    read_feed,
    read_for_parsing,
    read_table,
    build_schema,
)
from scorebook.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Landed:
    """The raw source data for a pipeline run."""

    feed: DataFrame
    injury_tokens: DataFrame
    injury_payloads: DataFrame
    total_pages: DataFrame
    leader_pages: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(
            feed=read_feed(spark, data_dir),
            injury_tokens=read_table(spark, data_dir, "injury_tokens"),
            injury_payloads=read_for_parsing(spark, data_dir, "injury_payloads"),
            total_pages=read_table(spark, data_dir, "total_pages"),
            leader_pages=read_table(spark, data_dir, "leader_pages"),
        )


def load_tables(
    warehouse: Warehouse,
    sources: Landed,
    run_date: date,
    field_types: FurtherTypes = AS_TEXT,
) -> list[str]:
    """Load pitches and refresh injuries, returning any validation errors that aborted the refresh.

    Each write is a single commit and days already loaded are skipped, so an interrupted run is safe
    to retry. ``field_types`` sets the types of extra fields in the injury reports.
    """
    warehouse.pitches.create(build_schema(PITCH_COLUMNS))
    warehouse.injuries.create(build_schema(INJURY_COLUMNS))
    yesterday = run_date - timedelta(days=1)
    if is_day_loaded(warehouse.pitches, yesterday):
        log.info("The pitches of %s are stored already", yesterday)
    else:
        load_day(warehouse.pitches, sources.feed, yesterday)
    return refresh(
        warehouse, sources.injury_tokens, sources.injury_payloads, run_date, field_types
    )


def run_daily_pipeline(
    warehouse: Warehouse,
    sources: Landed,
    run_date: date,
    season: int,
    registry: AuditRegistry = EMPTY_REGISTRY,
    field_types: FurtherTypes = AS_TEXT,
) -> DataFrame:
    """Load and audit the tables, returning one row per ``step``. Failed checks do not roll back writes.

    ``row_count`` is the table's row count for a load, and the number of failing rows for a check.
    """
    errors = load_tables(warehouse, sources, run_date, field_types)
    pitches = warehouse.pitches.read()
    injuries = warehouse.injuries.read()
    check_results = run_quality_gate(
        warehouse,
        pitches,
        injuries,
        sources.total_pages,
        sources.leader_pages,
        season,
        registry,
    )
    return (
        _summarize_load_step("load_pitches", pitches, passed=True)
        .union(_summarize_load_step("refresh_injuries", injuries, passed=not errors))
        .union(check_results.select("check_name", "failing_rows", "passed"))
    )


def _summarize_load_step(step: str, df: DataFrame, passed: bool) -> DataFrame:
    return df.agg(
        lit(step).alias("step"),
        count("*").alias("row_count"),
        lit(passed).alias("passed"),
    )
