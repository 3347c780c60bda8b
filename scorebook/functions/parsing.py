"""Strict string parsers that return null for invalid input and never raise.

Spark's built-in casts are too lenient for raw data: they accept ``1.5d`` as a number, ignore
trailing text after a date, and interpret the two-digit year 95 as 2095.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

Parser = Callable[[Column], Column]

_INTEGER = r"^[+-]?[0-9]++(?:\.0++)?\z"
_NUMBER = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?\z"
_GROUPED_DIGITS = r"^(?:[0-9]++|[0-9]{1,3}(?:,[0-9]{3})++)\z"
_SHORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_TIME = r"(?:[01][0-9]|2[0-3])(?::[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?)?"
_ISO_TIMESTAMP = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:([T ]{_TIME})(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)?)?\z"
# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
_TWO_DIGIT_YEAR_PIVOT = "69"


def is_number(text: Column) -> Column:
    """Return whether text is a decimal number with an optional exponent. Literals such as NaN are rejected."""
    return text.rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer, allowing the trailing ``.0`` left when a source converts ids to floats."""
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse like ``parse_integer``, but also accept whole numbers in scientific notation, as JSON allows."""
    decimal_value = text.try_cast("decimal(38,19)")
    return coalesce(
        parse_integer(text),
        when(
            is_number(text) & (decimal_value % 1 == 0), decimal_value.try_cast("bigint")
        ),
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean"))


def parse_grouped_digits(text: Column) -> Column:
    """Parse a count with optional thousands separators, such as ``1234`` or ``1,234``."""
    return when(text.rlike(_GROUPED_DIGITS), replace(text, lit(",")).try_cast("bigint"))


def parse_short_date(text: Column) -> Column:
    """Parse a valid month/day/two-digit-year date with optional zero padding, such as ``7/4/21``."""
    century = when(substring(text, -2, 2) >= _TWO_DIGIT_YEAR_PIVOT, "19").otherwise(
        "20"
    )
    iso_text = concat(century, regexp_replace(text, _SHORT_DATE, "$3-$1-$2"))
    return when(text.rlike(_SHORT_DATE), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp."""
    return when(text.rlike(_ISO_TIMESTAMP), substring(text, 1, 10).try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as local wall-clock time, ignoring any UTC offset."""
    return when(
        text.rlike(_ISO_TIMESTAMP),
        regexp_replace(text, _ISO_TIMESTAMP, "$1$2").try_cast("timestamp_ntz"),
    )


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


# Parser for each column type.
PARSERS: dict[str, Parser] = {
    "boolean": parse_boolean,
    "int": lambda text: parse_integer(text).try_cast("int"),
    "bigint": parse_integer,
    "double": parse_number,
    "date": parse_iso_date,
    "timestamp_ntz": parse_iso_timestamp,
}
