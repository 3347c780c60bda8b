"""Extract the cells of a page's first HTML table.

Spark's XPath functions need well-formed XML, which pages rarely are. These patterns allow any tag
case, attributes, omitted end tags and tables nested to any depth. Merged cells count as one cell.
"""

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from scorebook.functions.columns import evaluate_once

_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = r"<(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)"
_TAG = r"""<(/?[a-z][^\s/>]*+)(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\z)"""
_BARE_TAG = r"<(?:/?[A-Za-z][^>]*+)?>"
_SPACE = r"[\s\p{Z}\x85]"
_OUTER_SPACE = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"
_ENTITY = r"^&(?:#0*([0-9]{1,7}+)(?![0-9])|#[xX]0*(\p{XDigit}{1,6}+)(?!\p{XDigit})|([A-Za-z][A-Za-z0-9]*+));?"
_OUTER, _INNER, _ELSEWHERE = "oie"

# HTML 4 named entities, plus the HTML5 entities for ASCII characters and whitespace.
_NAMED_ENTITIES = {
    name.rstrip(";"): text
    for name, text in html5.items()
    if name.rstrip(";") in name2codepoint or text.isascii() or text.isspace()
}


def first_table(html: Column) -> Column:
    """Parse the first table outside comments and scripts into rows of cell text; empty if there is no table.

    Cell text has tags stripped, entities decoded and surrounding whitespace trimmed.
    """
    normalized_html = regexp_replace(html, f"(?is){_COMMENT}|{_SCRIPT}|{_TAG}", "<$2>")
    table = evaluate_once(
        split(normalized_html, "(?i)(?=</?table>)"), _extract_outer_table
    )
    return transform(
        regexp_extract_all(table, lit(_element_pattern("tr")), 1),
        lambda row: transform(
            regexp_extract_all(row, lit(_element_pattern("t[dh]")), 1), _cell_text
        ),
    )


def decode_entities(text: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#160;``, leaving unknown entities unchanged."""
    decoded = array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _extract_outer_table(fragments: Column) -> Column:
    """Extract the first table from HTML split before each table tag, stripping nested tables' row and cell tags."""

    def track_depth(acc: Column, fragment: Column) -> Column:
        opens_table = fragment.rlike("(?i)^<table>")
        closes_table = fragment.rlike("(?i)^</table>")
        # The depth is 0 before the first table, and null once that table is closed.
        depth = (
            when(opens_table, acc.depth + 1)
            .when(closes_table & (acc.depth > 0), when(acc.depth > 1, acc.depth - 1))
            .otherwise(acc.depth)
        )
        scope = when(depth == 1, _OUTER).when(depth > 1, _INNER).otherwise(_ELSEWHERE)
        return struct(depth.alias("depth"), concat(acc.places, scope).alias("places"))

    def extract_markup(fragment: Column, scope: Column) -> Column:
        return when(scope == _OUTER, fragment).when(
            scope == _INNER, regexp_replace(fragment, "(?i)</?t[rdh]>", "<>")
        )

    scopes = aggregate(
        fragments, struct(lit(0).alias("depth"), lit("").alias("places")), track_depth
    ).places
    return array_join(zip_with(fragments, split(scopes, ""), extract_markup), "")


def _element_pattern(tag: str) -> str:
    """Build a regex that captures an element's content up to its end tag or next sibling."""
    return rf"(?is)<{tag}>((?:[^<]++|<(?!/?{tag}>))*+)"


def _cell_text(cell: Column) -> Column:
    return regexp_replace(
        evaluate_once(regexp_replace(cell, _BARE_TAG, ""), decode_entities),
        _OUTER_SPACE,
        "",
    )


def _decode_leading_entity(fragment: Column) -> Column:
    decimal, hexadecimal, name = (
        regexp_extract(fragment, _ENTITY, group) for group in (1, 2, 3)
    )
    entity_map = from_json(lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")
    code_point = (
        when(decimal != "", decimal)
        .when(hexadecimal != "", conv(hexadecimal, 16, 10))
        .cast("int")
    )
    character = when(name != "", try_element_at(entity_map, name)).otherwise(
        evaluate_once(code_point, _character)
    )
    return coalesce(concat(character, regexp_replace(fragment, _ENTITY, "")), fragment)


def _character(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
