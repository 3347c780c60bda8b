"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader applies one header to all of its files. These expressions parse each text
independently, so each can have its own header. All regex quantifiers are possessive, which keeps
matching linear and avoids stack overflows on inputs of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from scorebook.functions.columns import evaluate_once

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
# A quote opens a quoted field only at the start of a field; elsewhere it is a literal character.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"


def csv_records(text: Column) -> Column:
    """Split CSV text into an array of records without their LF or CRLF terminators, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def csv_header(text: Column) -> Column:
    """Return the first record's fields without scanning the rest, or null if there are no records."""
    return evaluate_once(
        regexp_extract(text, _RECORD, 0),
        lambda record: when(record != "", csv_fields(record)),
    )


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, f'^"({_INSIDE_QUOTES})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, f"^{_QUOTED}", "")
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
