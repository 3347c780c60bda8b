"""Parse raw CSV pitch exports, stored one file per table row, with schema drift between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    transform_values,
    when,
)

from scorebook.baseball import PITCH_COLUMNS
from scorebook.functions.columns import has_duplicates, storable_name
from scorebook.functions.csv_text import csv_fields, csv_header, csv_records
from scorebook.functions.parsing import empty_to_null
from scorebook.operators.further_fields import AS_TEXT, FIELD_COLUMNS, FurtherTypes
from scorebook.operators.schema import with_typed_columns

# Types of the extra columns known to appear in exports.
EXPORT_TYPES = {"pitcher_1": "bigint", "bat_speed": "double"}
EXPORT_COLUMNS = {**PITCH_COLUMNS, **EXPORT_TYPES}


def validate_exports(files: DataFrame) -> DataFrame:
    """Return each file's validation status, record count and number of records with the wrong field count."""
    parsed_files = files.select(
        "file_id", _column_names().alias("names"), _data_records().alias("records")
    )
    ragged_records = F.filter(
        "records", lambda record: array_size(csv_fields(record)) != array_size("names")
    )
    record_count = _array_size_or_zero(col("records"))
    status = when(record_count == 0, "empty").otherwise(_header_status(col("names")))
    return parsed_files.select(
        "file_id",
        status.alias("verdict"),
        record_count.alias("record_count"),
        _array_size_or_zero(ragged_records).alias("ragged_records"),
    )


def profile_export_columns(files: DataFrame) -> DataFrame:
    """Return the sanitized name, file count, collision count and export date range for each raw column name."""
    headers = files.select("export_date", csv_header(col("body")).alias("header"))
    headers = headers.withColumn("names", transform("header", storable_name))

    def flag_collision(raw_name: Column) -> Column:
        occurrence_count = array_size("names") - array_size(
            array_remove("names", storable_name(raw_name))
        )
        return struct(
            raw_name.alias("raw_name"), (occurrence_count > 1).alias("clashes")
        )

    return (
        headers.select(
            "export_date", inline(transform(array_distinct("header"), flag_collision))
        )
        .groupBy("raw_name")
        .agg(
            storable_name(col("raw_name")).alias("stored_name"),
            count("*").alias("file_count"),
            count_if("clashes").alias("clash_count"),
            F.min("export_date").alias("first_export"),
            F.max("export_date").alias("last_export"),
        )
    )


def export_records(files: DataFrame, extra_types: FurtherTypes = AS_TEXT) -> DataFrame:
    """Parse the files that pass validation into one typed row per record, using each file's own header.

    Extra columns go into the ``other_fields`` map and are validated against ``EXPORT_TYPES`` and
    ``extra_types``. Invalid records have a ``reason`` and their ``raw_text``; both are null
    for valid records.
    """
    known_columns = lit(list(EXPORT_COLUMNS))
    extra_columns = array_except("names", lit(list(PITCH_COLUMNS)))
    header_layout = {
        "width": array_size("names"),
        "positions": transform(known_columns, _column_index),
        "other_positions": map_from_arrays(
            extra_columns, transform(extra_columns, _column_index)
        ),
    }
    accepted_file_records = when(
        _header_status(col("names")) == "admitted", _data_records()
    )
    records = (
        files.withColumn("names", _column_names())
        .withColumns(header_layout)
        .select(
            "file_id", *header_layout, explode(accepted_file_records).alias("record")
        )
        .withColumn("fields", csv_fields(col("record")))
        .withColumn(
            "other_fields",
            transform_values(
                "other_positions", lambda _, position: _field_at(position)
            ),
        )
        .withColumn("text_fields", array().cast("array<string>"))
    )
    malformed_fields = concat_ws(
        ", ", empty_to_null(col("malformed")), empty_to_null(extra_types.unfit_names())
    )
    reason = when(array_size("fields") != col("width"), "ragged_record").when(
        malformed_fields != "", concat(lit("malformed "), malformed_fields)
    )
    return (
        with_typed_columns(records, transform("positions", _field_at), EXPORT_COLUMNS)
        .withColumn("reason", reason)
        .select(
            "file_id",
            *PITCH_COLUMNS,
            *FIELD_COLUMNS,
            "reason",
            when(col("reason").isNotNull(), col("record")).alias("raw_text"),
        )
    )


def _column_names() -> Column:
    return transform(csv_header(col("body")), storable_name)


def _data_records() -> Column:
    return F.filter(csv_records(col("body")), lambda _, index: index > 0)


def _header_status(column_names: Column) -> Column:
    has_game_date = array_contains(column_names, "game_date").eqNullSafe(True)
    return (
        when(~has_game_date, "no_game_date")
        .when(has_duplicates(column_names), "name_clash")
        .otherwise("admitted")
    )


def _column_index(name: Column) -> Column:
    return array_position("names", name).cast("int") - 1


def _field_at(position: Column) -> Column:
    return empty_to_null(get("fields", position))


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0)).cast("bigint")
