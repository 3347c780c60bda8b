"""Read tables from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.baseball import INJURY_COLUMNS, PITCH_COLUMNS

_MANY_TASKS_PER_CORE = 16
_PAGE_COLUMNS = {
    "page_id": "bigint",
    "team": "string",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "html": "string",
}

TABLE_COLUMNS = {
    "pitches": PITCH_COLUMNS,
    "injuries": INJURY_COLUMNS,
    "pitch_feed": {
        "feed_id": "bigint",
        "landed_at": "timestamp_ntz",
        **PITCH_COLUMNS,
        "game_date": "timestamp_ntz",
    },
    "pitch_files": {
        "file_id": "bigint",
        "export_date": "date",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "injury_tokens": {"run_date": "date", "season": "bigint", "loaddate": "string"},
    "injury_payloads": {
        "payload_id": "bigint",
        "season": "bigint",
        "loaddate": "string",
        "team": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "total_pages": _PAGE_COLUMNS,
    "leader_pages": {**_PAGE_COLUMNS, "season": "bigint"},
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def build_schema(column_types: Mapping[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in column_types.items())
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference before planning."""
    return spark.read.schema(build_schema(TABLE_COLUMNS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of raw text, repartitioning it as needed for parallel parsing."""
    df = read_table(spark, data_dir, table_name)
    return repartition_for_parsing(df, df)


def repartition_for_parsing(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` by id (its first column), unless ``source_df`` has enough partitions to balance the load.

    Spark splits files by compressed size, which is a poor proxy for parsing time because duplicate
    text compresses to almost nothing. Shuffling the text is much cheaper than parsing it.
    """
    num_partitions = source_df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if num_partitions > _MANY_TASKS_PER_CORE * num_cores
        else df.repartition(max(num_partitions, num_cores), df.columns[0])
    )


def read_all_columns(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read any table with all of its columns, including undeclared ones."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with its declared types, merging in extra columns from any delivery."""
    path = table_path(data_dir, "pitch_feed")
    declared_fields = {
        field.name: field for field in build_schema(TABLE_COLUMNS["pitch_feed"])
    }
    merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.read.schema(
        StructType([declared_fields.get(field.name, field) for field in merged_schema])
    ).parquet(path)
