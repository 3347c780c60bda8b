"""Compare the text parsing expressions with Python's standard parsers. All malformed inputs are synthetic."""

import csv
import html
import io
import json
from collections import Counter
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, date_add, lit, map_keys, sort_array, transform

from scorebook.functions import parsing
from scorebook.functions.csv_text import csv_fields, csv_header, csv_records
from scorebook.functions.html_text import decode_entities, first_table
from scorebook.functions.json_text import json_objects, extract_script_array
from scorebook.functions.seasons import (
    sample_audit_season,
    last_auditable_season,
    seasons_through,
)


@pytest.fixture
def apply(spark):
    def evaluate(function, texts):
        texts = list(texts)
        df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
        return dict(
            zip(texts, [row[0] for row in df.select(function(col("text"))).collect()])
        )

    return evaluate


def csv_rows(text):
    return transform(csv_records(text), csv_fields)


@pytest.mark.parametrize(
    "parser, fitting, unfit",
    [
        (
            parsing.parse_integer,
            {"7": 7, "-7": -7, "200123.0": 200123, "9223372036854775807.0": 2**63 - 1},
            ["7.5", "7th", "1e3", "1,234", " 7", "7\n", "٧", "9223372036854775808"],
        ),
        (
            parsing.parse_whole_number,
            {"2021.0": 2021, "1.2345678E7": 12345678},
            ["2021.5", "1E-1", "1E30", "true"],
        ),
        (
            parsing.parse_number,
            {"1.5": 1.5, "-.5": -0.5, "2.": 2.0, "1e-3": 0.001},
            ["1.5d", "0x10", "NaN", "inf", "."],
        ),
        (
            parsing.parse_grouped_digits,
            {"1,234": 1234, "1234": 1234, "0": 0},
            ["1,23", ",123", "-1", "--", "1.0"],
        ),
        (
            parsing.parse_iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2024-02-29T23:59:59.999-07:00": date(2024, 2, 29),
            },
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-29 noon",
                "2024-02-29 25:00:00",
            ],
        ),
        (
            parsing.parse_iso_timestamp,
            {
                "2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250000),
                "2024-03-10": datetime(2024, 3, 10),
            },
            ["now", "2024-03-10T", "2024-13-01T00:00:00"],
        ),
        (
            parsing.parse_short_date,
            {"4/5/21": date(2021, 4, 5)},
            ["4/5/2021", "TBD", "4/5/21 ", "4/5/1", "004/5/21"],
        ),
    ],
)
def test_parsers_accept_only_valid_input(apply, parser, fitting, unfit):
    expected = {**fitting, **dict.fromkeys([*unfit, "", None])}
    assert apply(parser, expected) == expected


def test_short_dates_match_strptime(apply):
    def strptime(text):
        try:
            return datetime.strptime(text, "%m/%d/%y").date()
        except ValueError:
            return None

    months = ("0", "2", "02", "12", "13")
    days = ("0", "1", "09", "29", "31", "32")
    texts = [
        f"{month}/{day}/{year:02d}"
        for month in months
        for day in days
        for year in range(100)
    ]
    assert apply(parsing.parse_short_date, texts) == {
        text: strptime(text) for text in texts
    }


def test_csv_matches_csv_module_on_random_text(apply):
    rng = Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"x"', '"a""b",', "\n", "\r\n"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)}
    expected = {
        text: [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
    }
    assert apply(csv_rows, texts) == expected
    assert apply(csv_header, texts) == {
        text: rows[0] if rows else None for text, rows in expected.items()
    }


def test_csv_parses_large_fields_and_records(apply):
    row = ['say "hi",\n' * 100_000, *["x"] * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    assert list(apply(csv_rows, [buffer.getvalue()]).values()) == [[row]]


def test_json_objects_match_json_module_on_malformed_input(apply):
    def parse_object_keys(text):
        try:
            # json.loads accepts NaN, which is invalid JSON; parse_constant=int rejects it.
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        if isinstance(value, list) and all(isinstance(item, dict) for item in value):
            return [sorted(item) for item in value]

    rng = Random(0)
    valid_json = '[{"a": 1, "b": [2, {"c": "]"}]}, {}, {"a": null}] '
    texts = set()
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(
            [
                "",
                "[",
                "]",
                "{",
                "}",
                ",",
                '"',
                "'",
                "null",
                ",[]",
                ",{}",
                "0",
                "\n",
                "NaN,",
            ]
        )
        texts.add(
            valid_json[:offset]
            + replacement
            + valid_json[offset + rng.choice([0, 1, 2, 99]) :]
        )
    actual = apply(
        lambda text: transform(
            json_objects(text), lambda item: sort_array(map_keys(item))
        ),
        texts,
    )
    assert actual == {text: parse_object_keys(text) for text in texts}


def test_json_values_are_strings_and_duplicate_keys_keep_last_value(apply):
    text = '[{"id": "7", "n": 1, "name": "\\u00e9", "none": null, "n": 2.5}]'
    assert apply(json_objects, [text])[text] == [
        {"id": "7", "n": "2.5", "name": "é", "none": None}
    ]


def test_json_numbers_preserve_source_formatting(apply):
    numbers = [
        "20210405.0",
        "1.50",
        "1e2",
        "-0",
        "9007199254740993.0",
        '[1.50,{"a:":"1:","":":\\"2"},null]',
    ]
    expected = {f'[{{"n": {number}}}]': [{"n": number}] for number in numbers}
    expected |= {
        '[{"": "1:", ":": "[\\"2:\\"]"}]': [{"": "1:", ":": '["2:"]'}],
        "[{1: 2}]": None,
        '[{"n": 01}]': None,
    }
    assert apply(json_objects, expected) == expected


def test_parse_iso_timestamp_ignores_utc_offset(apply):
    texts = [
        "2024-09-02T05:00:00Z",
        "2024-09-02T05:00:00-07:00",
        "2024-09-02 05:00+0200",
    ]
    assert apply(parsing.parse_iso_timestamp, texts) == dict.fromkeys(
        texts, datetime(2024, 9, 2, 5)
    )


def test_extract_script_array_matches_greedily_within_one_line(apply):
    page = 'var metadata = [1];\nvar data = [\n];\nvar data = ["a]; b"]; f();\nvar data = [2];'
    assert apply(lambda text: extract_script_array(text, "data"), [page, "<p>"]) == {
        page: '["a]; b"]',
        "<p>": "",
    }


def test_first_table_parses_irregular_html(apply):
    expected = {
        "<TABLE><tr><TH><b>Year</b><br></TH></tr></TABLE><table><tr><td>second</td></tr></table>": [
            ["Year"]
        ],
        "<!-- <table><tr><td>old --><table><tr><td>1<!-- </td><td> -->2</table>": [
            ["12"]
        ],
        "<script>x = '<table><tr><td>code'</script><table><tr><td>real</table>": [
            ["real"]
        ],
        "<table><thead><tr><th>a<th>b<tbody><tr><td>1<td><tr></table>": [
            ["a", "b"],
            ["1", ""],
            [],
        ],
        "<table><tr><td title='a > b' class=\"</td>\">\n&nbsp;1&#44;234 </td></tr></table>": [
            ["1,234"]
        ],
        "<table><tr><td>&lt;b&gt; &amp;nbsp; 1 < 2</td></tr></table>": [
            ["<b> &nbsp; 1 < 2"]
        ],
        "<table><tr><td><table><tr><td>in</td></tr></table></td><td>out</td></tr></table>": [
            ["in", "out"]
        ],
        "<tablet><track><table><tr><td>cut off": [["cut off"]],
        "<p>Too busy": [],
        None: None,
    }
    assert apply(first_table, expected) == expected


@pytest.mark.parametrize("depth", [2, 3, 500])
def test_first_table_preserves_outer_rows_with_nested_tables(apply, depth):
    inner = "<table><tr><td>" * depth + "x" + "</td></tr><tr><td></TABLE>" * depth
    page = f"</table><table><tr><td>2021<td>{inner}y<td>{inner}<tr><td>2022</table><table><tr><td>second"
    assert apply(first_table, [page])[page] == [["2021", "xy", "x"], ["2022"]]


def test_first_table_extracts_cells_from_random_markup(apply):
    rng = Random(0)

    def render_element(tag, content, end_tag_optional=True):
        attributes = rng.choice(
            ["", " class=c", "\n title='a>b'", ' data-x="<td>" hidden']
        )
        end_tag = rng.choice(
            [f"</{tag}>", f"</{tag.upper()} >\n", *[""] * end_tag_optional]
        )
        return f"<{rng.choice([tag, tag.upper()])}{attributes}>{content}{end_tag}"

    def render_cell(text):
        encoded = "".join(
            rng.choice([html.escape(char), f"&#{ord(char)};", f"&#x{ord(char):X};"])
            for char in text
        )
        padding = rng.choices(
            ["", " ", "&nbsp;", "<br/>", "<!-- <td> -->", "<span>", "\n"], k=2
        )
        return render_element(rng.choice(["td", "th"]), encoded.join(padding))

    expected = {}
    for _ in range(500):
        rows = [
            rng.choices(["1,234", "Year", "", "a & <b>", "é😀"], k=rng.randrange(4))
            for _ in range(3)
        ]
        markup = "".join(
            render_element("tr", "".join(map(render_cell, row))) for row in rows
        )
        expected[
            f"<p>{render_element('table', markup, end_tag_optional=False)}<table><tr><td>other"
        ] = rows
    assert apply(first_table, expected) == expected


def test_first_table_parses_large_pages(apply):
    table = (
        "<table>"
        + "<tr><td>1</td></tr>" * 20_000
        + "<tr><td>"
        + "<b> </b>" * 50_000
        + "2"
    )
    page = "<p>filler</p>" * 200_000 + table
    assert apply(first_table, [page])[page] == [["1"]] * 20_000 + [["2"]]


def test_decode_entities_matches_html_module(apply):
    texts = [
        "&#89;&#x65;ar",
        "a&b",
        "&&amp;&",
        "&amp;lt;",
        "&eacute;&comma;&#128512;",
        "&unknown; &#;",
        "1&nbsp 2",
        "",
    ]
    assert apply(decode_entities, texts) == {
        text: html.unescape(text) for text in texts
    }


def test_seasons_are_derived_from_run_date(apply):
    expected_seasons = {
        "2019-12-31": [],
        "2020-01-01": [2020],
        "2022-06-01": [2020, 2021, 2022],
    }
    assert (
        apply(lambda text: seasons_through(text.cast("date"), 2020), expected_seasons)
        == expected_seasons
    )
    expected_last_season = {"2024-04-30": 2023, "2024-05-01": 2024}
    assert (
        apply(
            lambda text: last_auditable_season(text.cast("date")), expected_last_season
        )
        == expected_last_season
    )


def test_audit_season_sampling_is_uniform_and_varies_by_seed(spark):
    days_df = spark.range(365).select(
        date_add(lit(date(2024, 5, 1)), col("id").cast("int")).alias("day")
    )
    samples = days_df.select(
        *[sample_audit_season(col("day"), 2017, seed) for seed in range(10)]
    ).collect()
    counts = Counter(season for row in samples for season in row)
    assert sorted(counts) == list(range(2017, 2025))
    assert all(abs(count - 3650 / 8) < 80 for count in counts.values())
    assert [row[0] for row in samples] != [row[1] for row in samples]
