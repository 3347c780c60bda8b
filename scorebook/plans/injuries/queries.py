"""Run the injury jobs on a data directory. Writes go to a new scratch warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from scorebook.baseball import INJURY_COLUMNS
from scorebook.plans.defaults import RUN_DATE, WEEK_BEFORE
from scorebook.plans.injuries import profile, refresh, versions
from scorebook.sources.dataset import read_for_parsing, read_table, read_all_columns
from scorebook.warehouse import Warehouse


def refresh_injuries(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the injury table with the reports announced for a run date.

    A missing season or malformed value aborts the refresh and preserves the existing rows. Returns the stored table.
    """
    warehouse = Warehouse.scratch(spark).with_injuries(data_dir)
    refresh.refresh(warehouse, *_read_report_tables(spark, data_dir), run_date)
    return warehouse.injuries.read().select(*INJURY_COLUMNS)


def refresh_injuries_recovery(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (WEEK_BEFORE, RUN_DATE),
) -> DataFrame:
    """Run consecutive refreshes to show that an aborted refresh needs no cleanup before the next.

    Returns one row per run date and stored season, summarizing the table after that attempt.
    """
    warehouse = Warehouse.scratch(spark).with_injuries(data_dir)
    summaries = []
    for run_date in run_dates:
        errors = refresh.refresh(
            warehouse, *_read_report_tables(spark, data_dir), run_date
        )
        by_season = warehouse.injuries.read().groupBy(
            lit(run_date).alias("run_date"), "season"
        )
        summaries.append(
            by_season.agg(
                lit(not errors).alias("refreshed"),
                count("*").alias("row_count"),
                F.max("loaddate").alias("newest_loaddate"),
            )
        )
    return reduce(DataFrame.union, summaries)


def refresh_injuries_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = WEEK_BEFORE
) -> DataFrame:
    """Load the valid injury records from corrupt reports, for when waiting for corrected ones is not an option.

    Returns one row per payload, with counts of records loaded, dropped for having no season, and quarantined.
    """
    return refresh.refresh_with_quarantine(
        Warehouse.scratch(spark), *_read_report_tables(spark, data_dir), run_date
    )


def merge_injury_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge changes into the injury table by key and record them in a change log.

    Returns one row per added, removed or changed key, which a full refresh does not track.
    """
    warehouse = Warehouse.scratch(spark).with_injuries(data_dir)
    return refresh.merge_changes(
        warehouse, *_read_report_tables(spark, data_dir), run_date
    )


def clear_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the injury table, as for a manual rebuild.

    Returns one row per stage, with the row count and columns visible to readers at that point.
    """
    table = Warehouse.scratch(spark).with_injuries(data_dir).injuries
    injuries = read_all_columns(spark, data_dir, "injuries")

    def summarize_stage(stage: str) -> DataFrame:
        df = table.read()
        column_names = lit(",".join(df.columns))
        return df.agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            column_names.alias("column_names"),
        )

    summaries = [summarize_stage("before")]
    table.clear()
    summaries.append(summarize_stage("cleared"))
    table.append(injuries.limit(0))
    summaries.append(summarize_stage("empty_append"))
    table.append(injuries)
    summaries.append(summarize_stage("refilled"))
    return reduce(DataFrame.union, summaries)


def announced_injury_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the announced report version and its landed payload count for each run date and season.

    A null version or a count of 0 indicates a run whose refresh could not succeed.
    """
    tokens, payloads = (
        read_table(spark, data_dir, name)
        for name in ("injury_tokens", "injury_payloads")
    )
    return versions.get_announced_versions(tokens, payloads)


def injury_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each injury across report versions.

    A refresh keeps only the current state. The history records the versions at which each state started and ended.
    """
    history = Warehouse.scratch(spark).table("injury_history", partition_by="season")
    history.overwrite(
        versions.build_state_history(
            read_for_parsing(spark, data_dir, "injury_payloads")
        )
    )
    return history.read()


def injury_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each season's reports, with their counts and JSON types.

    The source adds fields without notice, so use this to detect schema drift early.
    """
    return profile.profile_fields(read_for_parsing(spark, data_dir, "injury_payloads"))


def parse_injury_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the reports' date fields with its parsed date.

    Values with status ``bad`` cause a refresh to abort.
    """
    return profile.profile_date_values(
        read_for_parsing(spark, data_dir, "injury_payloads")
    )


def _read_report_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "injury_tokens"), read_for_parsing(
        spark, data_dir, "injury_payloads"
    )
