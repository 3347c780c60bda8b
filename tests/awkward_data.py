"""Small test tables sampled from low-cardinality values to produce many ties, duplicates, nulls and edge cases.

All rows, pages and malformed payloads here are synthetic.
"""

import csv
import io
import json
from datetime import date, datetime, time, timedelta
from random import Random

from scorebook.baseball import GUEST_BATTER_ID, PITCH_COLUMNS

_PLAYERS = [GUEST_BATTER_ID, GUEST_BATTER_ID, -7, 0, 1, 2, 3, 4, 5, 2**40, None]
# Composed and decomposed forms of one letter, and two characters that UTF-8 and UTF-16 sort differently.
_UNICODE = ["é", "e\u0301", "😀", "\uffee"]
_CSV_EDGE_CASES = [
    'a "quote", and more',
    '"',
    '""',
    "two\nlines",
    "old\r\nends\r",
    "\\",
    '\\"',
    "nul\0",
    "\t",
    "#",
]
_TEXTS = ["", " ", " padded ", "null", None, *_CSV_EDGE_CASES, *_UNICODE]
_EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    999.9,
    1e-7,
    float("nan"),
    float("inf"),
    float("-inf"),
    None,
]
_STORED_DAYS = [
    date(2016, 5, 1),
    date(2017, 4, 29),
    date(2017, 4, 30),
    *(date(2023, 7, day) for day in (13, 14)),
    *(date(2023, 10, day) for day in (27, 28)),
    date(2023, 12, 31),
    *(date(2024, 7, day) for day in (20, 21, 26)),
    *(date(2024, 8, day) for day in (18, 19, 24)),
    date(2025, 6, 1),
]
_FEED_DAYS = [
    date(2023, 7, 14),
    *(date(2024, 8, day) for day in (18, 19, 24, 31)),
    date(2024, 9, 1),
    date(2024, 9, 2),
]
# The last two fall in the North American daylight saving time gap and overlap, respectively.
_LANDING_TIMES = [
    datetime(2024, 8, 25),
    datetime(2024, 9, 2, 5, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
_REPORT_DAYS = [
    date(2024, 8, 19),
    date(2024, 8, 26),
    date(2024, 8, 30),
    date(2024, 9, 2),
]
_VERSIONS = {day: f"{day}T05:00:00.5" for day in _REPORT_DAYS}
_TEAMS = ["A", "a", "B"]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pitches = [_random_pitch(rng, rng.choice(_STORED_DAYS)) for _ in range(900)]
    injuries = [_random_injury(rng) for _ in range(120)]
    return {
        "pitches": pitches + pitches[:100] + [pitches[0]] * 500,
        "pitch_feed": [
            _random_feed_row(rng, _random_pitch(rng, rng.choice(_FEED_DAYS)))
            for _ in range(300)
        ]
        + [_random_feed_row(rng, pitch) for pitch in pitches[:60]],
        "pitch_files": [
            {"export_date": rng.choice(_FEED_DAYS), "body": _random_export(rng)}
            for _ in range(60)
        ],
        "injuries": injuries + injuries[:20],
        "injury_tokens": _random_tokens(rng),
        "injury_payloads": [
            {
                "season": season,
                "loaddate": version,
                "team": team,
                "body": _random_report(rng, season, version, day.month == 8),
            }
            for season in range(2019, 2026)
            for day, version in _VERSIONS.items()
            for team in [*_TEAMS, rng.choice(_TEAMS)]
        ],
        "total_pages": [_random_page(rng, _random_totals_html(rng)) for _ in range(30)],
        "leader_pages": [
            _random_page(
                rng,
                _random_leaders_html(rng),
                season=rng.choice([2016, 2023, 2023, 2024, 2025]),
            )
            for _ in range(90)
        ],
    }


def _random_pitch(rng: Random, game_date: date) -> dict:
    measurements = {
        name: (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < 0.2
            else 90 + rng.random() / 50
        )
        for name, dtype in PITCH_COLUMNS.items()
        if dtype == "double"
    }
    return {
        "game_pk": rng.choice([0, 1, 1, 2, game_date.toordinal()]),
        "at_bat_number": rng.choice([None, -1, 0, 1, 2, 3, 5, 64, 65, 200]),
        "pitch_number": rng.choice([None, 0, 1, 1, 2, 3, 10, 64, 128, 2**40]),
        "game_date": game_date,
        "game_year": rng.choice([game_date.year] * 5 + [2023, None]),
        "game_type": rng.choice(["R"] * 12 + ["r", "R ", "S", "W", "", None]),
        "batter": rng.choice(_PLAYERS),
        "description": rng.choice(
            ["hit_into_play"] * 2
            + ["Hit_Into_Play", "ball", "foul", "called_strike", None]
        ),
        "events": rng.choice(
            [
                "single",
                "double",
                "triple",
                "home_run",
                "Single",
                "double_play",
                "",
                None,
                None,
            ]
        ),
        "pitcher": rng.choice(_PLAYERS),
        "bat_team": rng.choice([*_TEAMS, "A ", None]),
        "inning": rng.choice([1, 1, 1, 9, None]),
        "balls": rng.choice([0, 0, 1, 4, None]),
        "strikes": rng.choice([0, 0, 1, 2, None]),
        "pitch_type": rng.choice(["FF", "FF", "SL", "ff", "", "😀", "\uffee", None]),
        "des": rng.choice(_TEXTS),
        **measurements,
    }


def _random_feed_row(rng: Random, pitch: dict) -> dict:
    played_at = datetime.combine(
        pitch["game_date"], rng.choice([time.min, time(12), time.max])
    )
    landed_at = rng.choice(_LANDING_TIMES) + timedelta(
        hours=rng.choice([0, 0, 0, rng.randrange(48)])
    )
    return {**pitch, "game_date": played_at, "landed_at": landed_at}


def _random_export(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", "\r\n", "game_date", "error\nExport took too long\n"]
        )
    columns = [
        name
        for name in [*PITCH_COLUMNS, "pitcher.1", "bat.speed", "Wind, Speed", " des"]
        if rng.random() < 0.9
    ]
    columns += rng.choice([[]] * 8 + [["Pitcher_1"], ["des"]])
    rng.shuffle(columns)
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow([name.upper() if rng.random() < 0.1 else name for name in columns])
    for _ in range(rng.randrange(8)):
        day = rng.choice([date(2018, 4, 1), date(2019, 4, 1), _STORED_DAYS[0]])
        record = {
            name: 1.5 if isinstance(value, float) else value
            for name, value in _random_pitch(rng, day).items()
        }
        valid_dates = [day, f"{day} 00:00:00", f"{day}T23:59:59.5"]
        record["game_date"] = rng.choice(valid_dates * 3 + ["", "2018-02-30", "4/1/18"])
        record["pitcher.1"] = rng.choice([7, "7.0", None] * 3 + ["7.5", "7th"])
        record["bat.speed"] = rng.choice([71.5, "-7e1", None] * 3 + ["fast"])
        fields = [record.get(name, "calm") for name in columns]
        writer.writerow(rng.choice([fields] * 8 + [fields[:-1], [*fields, ""], []]))
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _random_injury(rng: Random) -> dict:
    injury_date = rng.choice(_STORED_DAYS[3:]) + timedelta(
        days=rng.choice([-30, -1, 0, 1, 7, 8, 28, 29])
    )
    return {
        "playerid": rng.choice(_PLAYERS),
        "season": rng.choice([2020, 2023, 2024]),
        "date": rng.choice([injury_date] * 6 + [None, None, date(1969, 12, 31)]),
        "injurysurgery": rng.choice(["Knee", "Knee", "knee ", "", None]),
        "returndate": rng.choice(
            [
                None,
                *(
                    injury_date + timedelta(days=days)
                    for days in (-5, 0, 1, 2, 7, 30, 31, 400)
                ),
            ]
        ),
        "loaddate": rng.choice([datetime(2024, 8, 12), None]),
        "pos": rng.choice(["P", "P", "p", "C", None]),
        "latestupdate": rng.choice(_TEXTS),
    }


def _random_tokens(rng: Random) -> list[dict]:
    version_tokens = [
        {"run_date": day, "season": season, "loaddate": token}
        for day, version in _VERSIONS.items()
        for season in range(2019, 2026)
        for token in (f'"{version}"', rng.choice([version, None, '""', "Too busy"]))
        if day.day != 30 or rng.random() < 0.3
    ]
    early_runs = [
        {"run_date": date(2019, 6, 1), "season": 2019},
        {"run_date": date(2021, 6, 1), "loaddate": None},
    ]
    return version_tokens + early_runs


def _random_report(
    rng: Random, season: int, version: str, inject_errors: bool
) -> str | None:
    if inject_errors and rng.random() < 0.2:
        non_array_payloads = [
            None,
            "",
            "null",
            '{"season": 2020}',
            '[{"season": 2020}',
            "[{}] and more",
        ]
        return rng.choice([*non_array_payloads, "[{}, null]", "[[]]", "[1]"])
    dates = ["7/4/21", "07/04/21", "12/31/69", "1/1/68", "2/29/00", "", None] * 4
    dates += (
        ["TBD", "2/30/21", "4/5/2021", " 7/4/21", "7/4/21\n", 7421, True]
        if inject_errors
        else []
    )
    records = []
    for _ in range(rng.randrange(5)):
        fields = {
            "playerId": rng.choice(
                [1, "1", 1.0, 123456789.0, None] * 3
                + ([1.5, "one"] if inject_errors else [])
            ),
            "season": rng.choice(
                [season, str(season), float(season), f"{season}.0", season - 1, None]
            ),
            "date": rng.choice(dates[:2]),
            "retrodate": rng.choice(dates),
            "returndate": rng.choice([None, ""]),
            "loaddate": rng.choice([version] * 9 + ["soon" if inject_errors else None]),
            "injurySurgery": "Knee",
            "team.code": rng.choice(_TEAMS),
            "latestUpdate": rng.choice(_TEXTS),
            "Rehab.Plan": rng.choice([1, 2.5, "1", False, [1], {"days": 2}, None]),
        }
        records.append(
            {name: value for name, value in fields.items() if rng.random() < 0.93}
        )
    return json.dumps(
        [*records, *records[:1], *[{}] * rng.randrange(2)], indent=rng.choice([None, 1])
    )


def _random_page(rng: Random, html: str, **extra_fields: int) -> dict:
    return {
        "team": rng.choice(_TEAMS),
        "url": rng.choice(["hot"] * 8 + list("abcdefghijkABCDE")),
        "fetched_at": rng.choice(_LANDING_TIMES),
        "html": rng.choice([html] * 12 + [None, "", "<h1>Too busy</h1>"]),
        **extra_fields,
    }


def _random_totals_html(rng: Random) -> str:
    headers = rng.sample(
        ["Year", "Pitches", "Pitches", "year", "Total Pitches"], k=rng.choice([4, 5])
    )
    cell_values = {
        "Year": ["2015", "2023", "2,024", " <b>2024</b>", "Total"],
        "Pitches": ["7", "&nbsp;1,234\u00a0", "--", "-1", "1,23", ""],
    }
    rows = [headers] + [
        [rng.choice(cell_values.get(header, ["9"])) for header in headers]
        for _ in range(rng.randrange(6))
    ]
    rows.append(["2024"])
    table = "".join(
        "<tr>" + "".join(f'<TD class="c">{cell}</TD>' for cell in row) + "</tr>\n"
        for row in rows
    )
    ignored_table = "<table><tr><th>Year</th><th>Pitches</th></tr><tr><td>2023</td><td>1</td></tr></table>"
    return f'<!-- {ignored_table} --><Table id="t"><thead>{table}</thead></Table>{ignored_table}'


def _random_leaders_html(rng: Random) -> str:
    entries = []
    for _ in range(rng.randrange(6)):
        fields = {
            "player_name": rng.choice(
                ["Doe, J.", "x];y", "😀", "\uffee", "line\u2028break", None]
            ),
            "b_hit_into_play": rng.choice([0, 3, "3", 2.5, None]),
            "hit": rng.choice([0, 1, "1.0", None] * 9 + ["many", True]),
            "Sprint.Speed": rng.choice(["27.5", -1e-3, None]),
        }
        player_id = rng.choice([GUEST_BATTER_ID, 1, "2", 3.0, 99] * 12 + [1.5, None])
        entries.append(
            {
                "player_id": player_id,
                **{name: value for name, value in fields.items() if rng.random() < 0.9},
            }
        )
    data = json.dumps(entries, ensure_ascii=rng.random() < 0.5)
    return f'<script>\nvar data = [\n];\n var data = {data}; // end\r\nvar data = [{{"player_id": 5}}];\n</script>'
