"""Load baseball data into a warehouse directory and audit it.

Exits with status 1 if a step or check fails, and status 2 if the warehouse rejects the command.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.catalog import QUERIES
from scorebook.operators.checks import failing_rows
from scorebook.operators.further_fields import FurtherTypes
from scorebook.operators.schema import SchemaError
from scorebook.plans.audits.gate import (
    CustomCheck,
    AuditRegistry,
    run_quality_gate,
    select_audit_season,
)
from scorebook.plans.daily.run import Landed, run_daily_pipeline
from scorebook.plans.injuries.refresh import refresh
from scorebook.plans.loading import days, exports, repairs
from scorebook.plans.reports.pitches import get_game_dates
from scorebook.plans.reports.statements import query_warehouse, run_statement
from scorebook.session import build_session
from scorebook.sources.dataset import (
    TABLE_COLUMNS,
    read_feed,
    read_for_parsing,
    read_table,
    build_schema,
    table_path,
)
from scorebook.sources.feed import FILE_OPTIONS, read_landed_day
from scorebook.storage.compaction import TARGET_FILE_BYTES, compact_files
from scorebook.storage.files import HadoopFileSystem
from scorebook.storage.table import ConcurrentWriteError
from scorebook.streaming.ingest import append_new_keys
from scorebook.streaming.runner import LandingFileStream
from scorebook.warehouse import Warehouse

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--data": {
        "required": True,
        "help": "folder of the landed tables, each as <name>.parquet",
    },
    "--landing": {
        "required": True,
        "help": "folder in which files of feed rows arrive",
    },
    "--format": {"choices": list(FILE_OPTIONS), "default": "parquet"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day of the run (default: today)",
    },
    "--season": {
        "type": int,
        "help": "season whose batter counts are audited (default: drawn from the run date)",
    },
    "--day": {"type": date.fromisoformat, "required": True},
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--year": {"type": int},
    "--game-type": {},
    "--add-columns": {
        "action": "store_true",
        "help": "widen the table instead of refusing new columns",
    },
    "--column-types": {
        "type": json.loads,
        "default": {},
        "help": "JSON object with the types of further columns",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "type other further columns by their values, not as text",
    },
    "--keys": {
        "type": json.loads,
        "default": {},
        "help": "JSON object with the key columns of further tables",
    },
    "--checks": {
        "type": json.loads,
        "default": {},
        "help": "JSON object of named SQL statements that find faults",
    },
    "--rewrite": {
        "action": "store_true",
        "help": "copy the rows into partitions, which makes later merges cheaper",
    },
    "--file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size that the merged files aim for",
    },
    "--table": {"required": True},
    "--version": {"type": int, "required": True},
    "--parameters": {
        "type": json.loads,
        "help": "JSON object with the values of the :name markers",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print the first rows)"
    },
    "statement": {},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_TYPE_OPTIONS = ("--column-types", "--infer-types")
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], bool | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, run_date=date.today())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    try:
        return 1 if args.run(build_session(), args) is False else 0
    except (
        ConcurrentWriteError,
        FileExistsError,
        FileNotFoundError,
        SchemaError,
    ) as error:
        logging.error("%s", error)
        return 2


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a command handler. A handler signals failure by returning False."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command("adopt", "--warehouse", "--data", "--rewrite")
def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing pitch and injury tables, by default without copying their files."""
    warehouse = (
        Warehouse(spark, args.warehouse)
        .with_pitches(args.data)
        .with_injuries(args.data)
    )
    if args.rewrite:
        for table in (warehouse.pitches, warehouse.injuries):
            table.overwrite(table.read())


@_command(
    "daily",
    "--warehouse",
    "--data",
    "--run-date",
    "--season",
    "--keys",
    "--checks",
    *_TYPE_OPTIONS,
)
def _daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load yesterday's pitches, rebuild the injury table and audit both."""
    warehouse = Warehouse(spark, args.warehouse)
    season = args.season or select_audit_season(spark, args.run_date)
    sources = Landed.in_folder(spark, args.data)
    registry = _build_registry(warehouse, args)
    return _report_results(
        warehouse,
        run_daily_pipeline(
            warehouse,
            sources,
            args.run_date,
            season,
            registry,
            _extra_field_types(args),
        ),
    )


@_command(
    "audit", "--warehouse", "--data", "--run-date", "--season", "--keys", "--checks"
)
def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Audit the stored pitch and injury tables without changing them."""
    warehouse = Warehouse(spark, args.warehouse)
    season = args.season or select_audit_season(spark, args.run_date)
    page_dfs = [
        read_table(spark, args.data, name) for name in ("total_pages", "leader_pages")
    ]
    stored_dfs = warehouse.pitches.read(), warehouse.injuries.read()
    return _report_results(
        warehouse,
        run_quality_gate(
            warehouse, *stored_dfs, *page_dfs, season, _build_registry(warehouse, args)
        ),
    )


@_command("load-day", "--warehouse", "--data", "--day")
def _load_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one day of the feed to the pitch table, even if that day is already loaded."""
    days.load_day(
        Warehouse(spark, args.warehouse).pitches, read_feed(spark, args.data), args.day
    )


@_command(
    "load-landed-day", "--warehouse", "--landing", "--format", "--day", "--column-types"
)
def _load_landed_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the feed files in a landing directory's game_day=<day> partition to the pitch table."""
    feed_df = read_landed_day(
        spark, args.landing, args.format, args.day, _feed_schema(args)
    )
    days.load_day(Warehouse(spark, args.warehouse).pitches, feed_df, args.day)


@_command("backfill", "--warehouse", "--data", "--run-date")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill past dates missing from the pitch table using the feed."""
    days.backfill_days(
        Warehouse(spark, args.warehouse).pitches,
        read_feed(spark, args.data),
        args.run_date,
    )


@_command("backfill-exports", "--warehouse", "--data", "--add-columns", *_TYPE_OPTIONS)
def _backfill_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill dates missing from the pitch table using the CSV exports."""
    files_df = read_for_parsing(spark, args.data, "pitch_files")
    exports.backfill_exports(
        Warehouse(spark, args.warehouse),
        files_df,
        args.add_columns,
        _extra_field_types(args),
    )


@_command("reload", "--warehouse", "--data", "--first-day", "--last-day")
def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a date range with the latest versions from the feed."""
    days.reload_days(
        Warehouse(spark, args.warehouse),
        read_feed(spark, args.data),
        args.first_day,
        args.last_day,
    )


@_command("merge-feed", "--warehouse", "--data")
def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert late-arriving and corrected pitches from the feed into the pitch table."""
    repairs.merge_corrections(
        Warehouse(spark, args.warehouse), read_feed(spark, args.data)
    )


@_command("follow-feed", "--warehouse", "--landing", "--format", "--column-types")
def _follow_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new pitches from feed files that have landed since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    feed_stream = LandingFileStream(
        spark, args.landing, args.format, _feed_schema(args)
    )
    append_new_keys(warehouse.pitches, warehouse.quarantine("feed_rows"), feed_stream)


@_command("deduplicate", "--warehouse")
def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the pitch table by key and quarantine the removed rows."""
    repairs.remove_duplicates(Warehouse(spark, args.warehouse))


@_command("recover", "--warehouse", "--data")
def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover pitches missing from already loaded games using the CSV exports."""
    exports.recover_pitches(
        Warehouse(spark, args.warehouse),
        read_for_parsing(spark, args.data, "pitch_files"),
    )


@_command("normalize", "--warehouse")
def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize malformed codes and incorrect seasons in the pitch table."""
    _write_or_show(
        repairs.normalize_codes(Warehouse(spark, args.warehouse)), output=None
    )


@_command("refresh-injuries", "--warehouse", "--data", "--run-date", *_TYPE_OPTIONS)
def _refresh_injuries(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Atomically rebuild the injury table from the announced reports."""
    report_dfs = read_table(spark, args.data, "injury_tokens"), read_for_parsing(
        spark, args.data, "injury_payloads"
    )
    return not refresh(
        Warehouse(spark, args.warehouse),
        *report_dfs,
        args.run_date,
        _extra_field_types(args),
    )


@_command("restore", "--warehouse", "--table", "--version")
def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a table to an earlier version, for example after a failed audit."""
    Warehouse(spark, args.warehouse).table(args.table).restore(args.version)


@_command("clear", "--warehouse", "--table")
def _clear(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate a table, preserving its schema. The rows can be restored."""
    Warehouse(spark, args.warehouse).table(args.table).clear()


@_command("compact", "--warehouse", "--table", "--file-bytes")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left in a table's partitions by repeated appends."""
    compact_files(Warehouse(spark, args.warehouse).table(args.table), args.file_bytes)


@_command("dates", "--warehouse", "--year", "--game-type")
def _dates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the stored game dates, optionally filtered by year and game type."""
    for row in get_game_dates(
        Warehouse(spark, args.warehouse).pitches.read(), args.year, args.game_type
    ).collect():
        print(row["game_date"])


@_command("sql", "statement", "--warehouse", "--parameters", "--output")
def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against any warehouse table. Quarantine and report tables are prefixed, e.g. quarantine_feed_rows."""
    _write_or_show(
        query_warehouse(
            Warehouse(spark, args.warehouse), args.statement, args.parameters
        ),
        args.output,
    )


@_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory. Any writes go to a temporary warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _extra_field_types(args: argparse.Namespace) -> FurtherTypes:
    return FurtherTypes(args.column_types, args.infer_types)


def _feed_schema(args: argparse.Namespace) -> StructType:
    return build_schema({**TABLE_COLUMNS["pitch_feed"], **args.column_types})


def _build_registry(warehouse: Warehouse, args: argparse.Namespace) -> AuditRegistry:
    """Build a registry of user-defined keys and checks, which may reference any warehouse or source table."""
    if not args.keys and not args.checks:
        return AuditRegistry()
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark, args.data)
    source_dfs = {
        name: read_table(spark, args.data, name)
        for name in TABLE_COLUMNS
        if fs.exists(table_path(args.data, name))
    }
    stored_dfs = {
        name: table.read() for name, table in warehouse.stored_tables().items()
    }
    check_fns = {
        name: partial(run_statement, spark, statement=statement)
        for name, statement in args.checks.items()
    }
    return AuditRegistry(
        source_dfs | stored_dfs,
        args.keys,
        [CustomCheck(name, "any", check_fn) for name, check_fn in check_fns.items()],
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_results(warehouse: Warehouse, results_df: DataFrame) -> bool:
    """Print the step results and the details of each failed check, and return whether all passed."""
    results = results_df.collect()
    warehouse.spark.createDataFrame(results, results_df.schema).show(truncate=False)
    failed_steps = [result[0] for result in results if not result["passed"]]
    for name in failed_steps:
        report = warehouse.report(name)
        if report.exists():
            print(f"Failing rows of {name}; the whole report is in {report.path}")
            failing_rows(report.read()).show(_MAX_DISPLAY_ROWS, truncate=False)
    return not failed_steps
