"""Parse injury reports from versioned JSON payloads and the version tokens announced by the source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode_outer,
    struct,
    transform,
    when,
)

from scorebook.baseball import FIRST_INJURY_SEASON, INJURY_COLUMNS
from scorebook.functions.columns import evaluate_once, has_duplicates, storable_name
from scorebook.functions.json_text import parse_tagged_objects, value_kind, value_text
from scorebook.functions.parsing import (
    PARSERS,
    empty_to_null,
    parse_short_date,
    strip_quotes,
)
from scorebook.operators.further_fields import AS_TEXT, FIELD_COLUMNS, FurtherTypes
from scorebook.operators.joins import semi_join_with_pushdown
from scorebook.operators.schema import with_typed_columns

# Values of the ``outcome`` column returned by ``injury_records``.
LOADED = "loaded"
NO_SEASON = "no_season"
MALFORMED = "malformed"
EMPTY_REPORT = "empty_report"
UNREADABLE_REPORT = "unreadable_report"

DATE_FIELDS = tuple(
    name for name, data_type in INJURY_COLUMNS.items() if data_type == "date"
)
_PARSERS = {**PARSERS, "date": parse_short_date}


def get_announced_payloads(
    payloads: DataFrame, tokens: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Semi-join payloads to the versions announced on ``run_date``, or on any date if it is None."""
    return semi_join_with_pushdown(payloads, get_expected_versions(tokens, run_date))


def get_expected_versions(tokens: DataFrame, run_date: date | None = None) -> DataFrame:
    """Return the distinct ``season`` and ``loaddate`` pairs announced on ``run_date``, or on any date if it is None."""
    season_filter = col("season") >= FIRST_INJURY_SEASON
    if run_date is not None:
        season_filter &= col("season") <= run_date.year
        tokens = tokens.filter(col("run_date") == run_date)
    return (
        tokens.filter(season_filter)
        .select("season", strip_quotes(col("loaddate")).alias("loaddate"))
        .distinct()
    )


def explode_report_objects(payloads: DataFrame) -> DataFrame:
    """Return one row per JSON object as a ``fields`` map. A payload without objects yields one row with a null map.

    The payload's season and loaddate are renamed to ``report_season`` and ``version`` to avoid colliding
    with object fields of the same names. Use ``field_text`` to read the fields.
    """
    metadata_cols = [
        "payload_id",
        "team",
        col("season").alias("report_season"),
        col("loaddate").alias("version"),
    ]
    return (
        payloads.select(
            *metadata_cols, parse_tagged_objects(col("body")).alias("objects")
        )
        .withColumn("readable", col("objects").isNotNull())
        .select("*", posexplode_outer("objects").alias("position", "fields"))
        .withColumn("names", transform(map_keys("fields"), storable_name))
        .withColumn("texts", transform(map_values("fields"), value_text))
        .drop("objects")
    )


def field_text(name: str) -> Column:
    """Look up a field's text by sanitized ``name`` in ``explode_report_objects`` output; null if absent."""
    return get("texts", array_position("names", name).cast("int") - 1)


def injury_records(
    payloads: DataFrame, extra_types: FurtherTypes = AS_TEXT
) -> DataFrame:
    """Parse each row of ``explode_report_objects`` into typed injury columns and an ``outcome``.

    Corrupt data never raises an error and is never dropped, so each job can decide how to handle it.
    Corrupt objects and payloads have a ``reason``. Fields outside ``INJURY_COLUMNS`` go into the
    ``other_fields`` map and are validated against ``extra_types``.
    """
    raw_values = array(*map(_text_to_parse, INJURY_COLUMNS))
    has_name_collision = has_duplicates(col("names"))
    malformed_fields = concat_ws(
        ", ", empty_to_null(col("malformed")), empty_to_null(extra_types.unfit_names())
    )
    outcome = (
        when(~col("readable"), UNREADABLE_REPORT)
        .when(col("fields").isNull(), EMPTY_REPORT)
        .when(field_text("season").isNull(), NO_SEASON)
        .when((col("malformed") != "") | has_name_collision, MALFORMED)
        .otherwise(LOADED)
    )
    is_malformed = col("outcome") == MALFORMED
    reason = (
        when(~col("readable"), "not a JSON array of objects")
        .when(is_malformed & has_name_collision, "two fields with one column name")
        .when(is_malformed, concat(lit("malformed "), "malformed"))
    )
    other_fields = map_filter(
        map_from_arrays("names", "texts"), lambda name, _: ~name.isin(*INJURY_COLUMNS)
    )
    text_fields = F.filter("names", _is_extra_string_field)
    return (
        with_typed_columns(
            explode_report_objects(payloads), raw_values, INJURY_COLUMNS, _PARSERS
        )
        .withColumns(
            {
                "other_fields": when(~has_name_collision, other_fields),
                "text_fields": text_fields,
            }
        )
        .withColumn("malformed", malformed_fields)
        .withColumn("outcome", outcome)
        .select(
            "payload_id",
            "team",
            "report_season",
            "version",
            "position",
            "outcome",
            reason.alias("reason"),
            *INJURY_COLUMNS,
            *FIELD_COLUMNS,
        )
    )


def get_corrupt_records(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return corrupt rows from ``injury_records`` with their ``raw_text``: the object's JSON or the full body.

    Errors, which are smaller than the payload body, are collected per payload so that each body is parsed only once.
    """
    corrupt_records = records.filter(is_corrupt())
    errors_by_payload = corrupt_records.groupBy("payload_id").agg(
        collect_list(struct("position", "reason")).alias("faults")
    )

    def add_raw_text(objects: Column) -> Column:
        return transform(
            "faults",
            lambda error: error.withField(
                "raw_text", coalesce(get(objects, error["position"]), "body")
            ),
        )

    errors_with_text = evaluate_once(from_json("body", "array<string>"), add_raw_text)
    return payloads.join(errors_by_payload, "payload_id").select(
        "payload_id", inline(errors_with_text)
    )


def is_loaded() -> Column:
    return col("outcome") == LOADED


def is_corrupt() -> Column:
    return col("outcome").isin(MALFORMED, UNREADABLE_REPORT)


def _is_extra_string_field(name: Column, position: Column) -> Column:
    json_type = value_kind(map_values("fields")[position])
    return ~name.isin(*INJURY_COLUMNS) & ~json_type.isin("number", "boolean")


def _text_to_parse(name: str) -> Column:
    """Return a field's text. For dates and timestamps, the source uses '' for unknown, so it becomes null."""
    return (
        empty_to_null(field_text(name))
        if name in (*DATE_FIELDS, "loaddate")
        else field_text(name)
    )
