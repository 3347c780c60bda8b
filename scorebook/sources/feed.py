"""Read, write and deduplicate the raw pitch feed, which includes duplicates, corrections and late-arriving rows."""

import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, json_object_keys, lit
from pyspark.sql.types import StringType, StructField, StructType

from scorebook.baseball import PITCH_KEY, has_complete_key
from scorebook.functions.csv_text import csv_header
from scorebook.operators.keys import latest_per_key
from scorebook.operators.schema import (
    align_to_schema,
    empty_dataframe,
    sanitize_columns,
)
from scorebook.storage.files import HadoopFileSystem, read_first_lines

# Delivery metadata columns. They order the versions of a pitch; the highest values identify the latest.
DELIVERY_COLUMNS = ("landed_at", "feed_id")

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# Per-format options that let values round-trip unchanged. The one exception is that CSV reads '' as null.
FILE_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "parquet": {},
}
_DAY_PARTITION_COLUMN = "game_day"
# Readers infer the codec from the file extension, so compressed and uncompressed files can coexist.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def game_day() -> Column:
    """Cast the feed's ``game_date`` timestamp to a date."""
    return col("game_date").cast("date")


def with_game_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("game_date", game_day())


def to_pitch_schema(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the pitch table schema. Extra source columns pass through."""
    return with_game_day(feed).drop(*DELIVERY_COLUMNS)


def get_latest_records(
    feed: DataFrame, key_cols: Sequence[str] = PITCH_KEY
) -> DataFrame:
    """Return the entire latest row for each complete key, with ``game_date`` cast to a date."""
    return latest_per_key(
        with_game_day(feed).filter(has_complete_key()), key_cols, DELIVERY_COLUMNS
    )


def find_incomplete_key_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that ``get_latest_records`` drops for an incomplete key, unchanged except for a ``reason``."""
    return feed.filter(~has_complete_key()).withColumn("reason", lit("incomplete_key"))


def write_landing_files(feed: DataFrame, landing_dir: str, file_format: str) -> None:
    """Append feed rows to a landing directory, partitioned by game day. CSV and JSON are gzipped."""
    options = FILE_OPTIONS[file_format] | (
        {} if file_format == "parquet" else _GZIP_OPTIONS
    )
    rebalanced_df = feed.withColumn(_DAY_PARTITION_COLUMN, game_day()).hint(
        "rebalance", _DAY_PARTITION_COLUMN
    )
    rebalanced_df.write.options(**options).partitionBy(_DAY_PARTITION_COLUMN).save(
        landing_dir, file_format, "append"
    )


def read_landed_day(
    spark: SparkSession,
    landing_dir: str,
    file_format: str,
    day: date,
    schema: StructType,
) -> DataFrame:
    """Read one day's feed partition without listing the others. Return an empty DataFrame if it is missing."""
    path = f"{landing_dir}/{_DAY_PARTITION_COLUMN}={day.isoformat()}"
    return read_feed_files(
        spark,
        [path] if HadoopFileSystem(spark, path).exists(path) else [],
        file_format,
        schema,
    )


def read_feed_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files or directories using the columns and types of ``schema``, appending any extra columns found.

    Columns are matched by name, ignoring order and case, with dots replaced by underscores. Extra CSV
    and JSON columns are read as strings; add a column to ``schema`` to give it another type.
    """
    declared_types = {field.name.lower(): field.dataType for field in schema}
    dfs = [empty_dataframe(spark, schema)]
    for file_schema, files in (
        _group_files_by_schema(spark, list(map(_escape_glob, paths)), file_format)
        if paths
        else []
    ):
        data_types = [
            declared_types.get(field.name.lower().replace(".", "_"), field.dataType)
            for field in file_schema
        ]
        reader = spark.read.format(file_format).options(**FILE_OPTIONS[file_format])
        df = reader.schema(
            StructType(list(map(StructField, file_schema.names, data_types)))
        ).load(files)
        dfs.append(align_to_schema(sanitize_columns(df), schema, add_columns=True))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _group_files_by_schema(
    spark: SparkSession, paths: list[str], file_format: str
) -> list[tuple[StructType, list[str]]]:
    """Return a (schema, paths) pair for each group of files that can be read together."""
    if file_format == "parquet":
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, paths)]
    if file_format == "json":
        column_names = (
            spark.read.text(paths)
            .select(explode(json_object_keys("value")))
            .distinct()
            .collect()
        )
        return [(_build_string_schema(sorted(name for name, in column_names)), paths)]
    # Spark reads CSV columns by position, so only files with the same header can be read together.
    file_groups = []
    for header, files in sorted(_group_files_by_first_line(spark, paths).items()):
        column_names = (
            spark.range(1, numPartitions=1).select(csv_header(lit(header))).first()[0]
        )
        file_groups.append((_build_string_schema(column_names), files))
    return file_groups


def _group_files_by_first_line(
    spark: SparkSession, paths: list[str]
) -> dict[str, list[str]]:
    """Group files by their first non-blank line, avoiding a Spark scan that would fully decompress every file."""
    input_files = sorted(map(unquote, spark.read.text(paths).inputFiles()))
    files_by_line = defaultdict(list)
    for path, line in zip(input_files, read_first_lines(spark, input_files)):
        if line is not None:
            files_by_line[line].append(_escape_glob(path))
    return files_by_line


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
