"""Test helpers for building small inputs and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from random import Random
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.baseball import PITCH_KEY
from scorebook.plain_sql import plain_sql
from scorebook.session import build_session
from scorebook.sources.dataset import TABLE_COLUMNS, build_schema, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_PITCH = {
    **dict.fromkeys(PITCH_KEY, 1),
    "game_year": 2024,
    "game_type": "R",
    "batter": 10,
    "pitcher": 20,
}
_DEFAULT_TIMESTAMP = datetime(2024, 9, 2, 6)
# Default column values, which tests can override. If the first column is an ID, it auto-increments from 1.
_DEFAULTS = {
    "pitches": {**_DEFAULT_PITCH, "game_date": date(2024, 8, 1)},
    "pitch_feed": {
        **_DEFAULT_PITCH,
        "game_date": datetime(2024, 9, 1),
        "landed_at": _DEFAULT_TIMESTAMP,
    },
    "pitch_files": {"export_date": date(2024, 8, 1), "landed_at": _DEFAULT_TIMESTAMP},
    "injuries": {"playerid": 20, "season": 2024, "pos": "P"},
    "injury_tokens": {"run_date": date(2020, 9, 2), "season": 2020, "loaddate": '"v1"'},
    "injury_payloads": {
        "season": 2020,
        "loaddate": "v1",
        "team": "A",
        "landed_at": _DEFAULT_TIMESTAMP,
    },
    "total_pages": {"team": "A", "url": "totals/A", "fetched_at": _DEFAULT_TIMESTAMP},
    "leader_pages": {
        "team": "A",
        "season": 2024,
        "url": "leaders/A",
        "fetched_at": _DEFAULT_TIMESTAMP,
    },
}


def create_spark_session() -> SparkSession:
    """Create a session in a daylight saving time zone far from UTC, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def build_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in TABLE_COLUMNS[table_name].items()
        ]
    )
    records = [
        {schema.names[0]: row_id, **_DEFAULTS[table_name], **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def build_table_df(
    spark: SparkSession, table_name: str, *rows: Mapping[str, Any]
) -> DataFrame:
    """Build a DataFrame with a known table's schema, using defaults or nulls for unspecified columns."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), build_schema(TABLE_COLUMNS[table_name])
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers on each later action."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the given columns (all by default) as sorted tuples, or as scalars for a single column."""
    collected = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] if len(row) == 1 else row for row in collected]


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with the metrics of every Spark task run inside the block."""
    sc, metrics = spark._jsc.sc(), []
    first_job_id = sc.dagScheduler().nextJobId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().nextJobId()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        metrics.extend(
            option.get() for option in optional_metrics if option.isDefined()
        )


def sum_shuffle_write_bytes(tasks: Iterable[Any]) -> int:
    return sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks)


def generate_large_pitches(count: int, **overrides: Any) -> list[dict[str, Any]]:
    """Generate pitches for one game, each with 2,000 bytes of random text that shuffle compression can't shrink."""
    return [
        {"at_bat_number": i, "des": Random(i).randbytes(1000).hex(), **overrides}
        for i in range(count)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_table(
            result.toArrow(), connection.sql(plain_sql(query_name)).to_arrow_table()
        )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to 12 digits."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _count_rows(actual)
    expected_rows = _count_rows(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected rows {unexpected[:3]}, missing rows {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _count_rows(table: pa.Table) -> Counter:
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12)
    return actual == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, isinstance(value, str), value) for value in row)
