"""Parse JSON arrays of objects whose schema is not known in advance."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    transform,
    transform_keys,
    transform_values,
    when,
)

from scorebook.functions.columns import evaluate_once, has_duplicates

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "scorebook: end of text"
# Spark would convert numbers through doubles and lose track of which values were quoted. To avoid this,
# scalars are tagged before parsing: "abc" becomes ":abc", and 1.50 becomes "1.50:".
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_SCALAR = rf'(?s)"({_CHARACTERS})(?:"|\z)|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)'
_TAGGED_SCALAR = rf'(?s)"([^":]++):"|("):({_CHARACTERS}")'


def json_objects(text: Column) -> Column:
    """One map of names to texts per object of a JSON array of objects; null if the text is anything else."""
    return transform(
        parse_tagged_objects(text),
        lambda fields: transform_values(fields, lambda _, v: value_text(v)),
    )


def parse_tagged_objects(text: Column) -> Column:
    """Parse like ``json_objects``, but return tagged values for use with ``value_text`` and ``value_kind``.

    If an object has duplicate keys, the last value is kept.
    """
    # Spark stops parsing after the first JSON value. It reaches the sentinel only if the text is
    # exactly one value with no trailing content.
    wrapped_json = concat(
        lit("["),
        regexp_replace(text, _SCALAR, '"$2:$1"'),
        lit(f',[{{"{_END_SENTINEL}":0}}]]'),
    )
    return evaluate_once(
        from_json(
            wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
        ),
        _objects_before_sentinel,
    )


def value_text(tagged: Column) -> Column:
    """Return a string's content, a number's original literal, or compact JSON for any other value."""
    return (
        when(tagged.startswith(":"), substr(tagged, lit(2)))
        .when(tagged.endswith(":"), substring_index(tagged, ":", 1))
        .otherwise(regexp_replace(tagged, _TAGGED_SCALAR, "$1$2$3"))
    )


def value_kind(tagged: Column) -> Column:
    """One of string, number, array, object and boolean; null for null."""
    return (
        when(tagged.startswith(":"), "string")
        .when(tagged.endswith(":"), "number")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isNotNull(), "boolean")
    )


def extract_script_array(html: Column, variable: str) -> Column:
    """Extract the array literal from the first line matching ``var <variable> = [...];``, or '' if none matches.

    The match extends to the line's last ``];``, since strings in the array may also contain that sequence.
    """
    return regexp_extract(html, rf"var {re.escape(variable)} = (\[[^\n]*\]);", 1)


def _objects_before_sentinel(parsed: Column) -> Column:
    objects = get(parsed, 0)
    is_complete = (array_size(parsed) == 2) & map_contains_key(
        get(get(parsed, 1), 0), _END_SENTINEL
    )
    has_only_objects = forall(objects, lambda fields: fields.isNotNull())
    return when(is_complete & has_only_objects, transform(objects, _deduplicate_fields))


def _deduplicate_fields(fields: Column) -> Column:
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, array_size(keys)), entry["key"]
        ),
    )
    deduplicated = when(has_duplicates(keys), map_from_entries(last_entries)).otherwise(
        fields
    )
    return transform_keys(
        deduplicated, lambda tagged_key, _: substr(tagged_key, lit(2))
    )
