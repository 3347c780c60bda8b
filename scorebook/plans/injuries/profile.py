"""Profile the raw injury reports to detect data quality issues before a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from scorebook.functions.columns import concat_matching_names, storable_name
from scorebook.functions.json_text import parse_tagged_objects, value_kind
from scorebook.functions.parsing import empty_to_null, parse_short_date
from scorebook.sources.injury_reports import (
    DATE_FIELDS,
    field_text,
    explode_report_objects,
)
from scorebook.storage.scratch import checkpoint

_JSON_TYPES = ("array", "boolean", "number", "object", "string")


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Return the present, absent and null counts and the observed value types per season and JSON field."""
    objects = payloads.select(
        "season", explode(parse_tagged_objects(col("body"))).alias("fields")
    )
    values = objects.select(
        "season", posexplode_outer("fields").alias("position", "field", "value")
    )
    values = values.withColumn("kind", value_kind(col("value")))
    has_type = {
        json_type: bool_or(col("kind") == json_type) for json_type in _JSON_TYPES
    }
    field_stats = checkpoint(
        values.groupBy("season", "field").agg(
            count("*").alias("present_count"),
            count_if(col("value").isNull()).alias("null_count"),
            count_if(coalesce("position", lit(0)) == 0).alias("objects_begun"),
            concat_matching_names(has_type, separator=",").alias("kinds"),
        )
    )
    season_totals = field_stats.groupBy("season").agg(
        F.sum("objects_begun").alias("objects")
    )
    return (
        field_stats.filter(col("field").isNotNull())
        .join(season_totals, "season")
        .select(
            "season",
            "field",
            storable_name(col("field")).alias("column_name"),
            "present_count",
            (col("objects") - col("present_count")).alias("absent_count"),
            "null_count",
            "kinds",
        )
    )


def profile_date_values(payloads: DataFrame) -> DataFrame:
    """Count each distinct raw value in the reports' date fields and classify it as ok, missing or bad."""
    date_structs = [
        struct(lit(name).alias("field"), field_text(name).alias("raw_text"))
        for name in DATE_FIELDS
    ]
    parsed = parse_short_date(col("raw_text"))
    status = (
        when(empty_to_null(col("raw_text")).isNull(), "missing")
        .when(parsed.isNull(), "bad")
        .otherwise("ok")
    )
    return (
        explode_report_objects(payloads)
        .select(inline(when(field_text("season").isNotNull(), array(*date_structs))))
        .groupBy("field", "raw_text")
        .agg(
            status.alias("status"),
            parsed.alias("parsed"),
            count("*").alias("occurrences"),
        )
    )
