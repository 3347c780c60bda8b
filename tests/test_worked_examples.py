"""Test audits and reports on small inputs against hand-computed results. All rows and pages are synthetic."""

import json
from datetime import date, datetime

import pytest

from scorebook.catalog import QUERIES
from tests.support import values, write_data_dir


def august_date(day):
    return date(2024, 8, day)


def rows(columns, *data):
    return [dict(zip(columns.split(), row)) for row in data]


def build_leaderboard_page(*entries):
    return f"var data = {json.dumps(rows('player_id hit player_name', *entries))};"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def test_day_load_health_classifies_duplicates(run):
    pitch_numbers = {
        (1, 1): [1, 2],
        (2, 2): [1, 1],
        (3, 3): [1, 1],
        (3, 4): [1],
        (4, 5): [1, 1, 2, None, None],
    }
    pitches = [
        (august_date(day), game, number)
        for (day, game), numbers in pitch_numbers.items()
        for number in numbers
    ]
    assert values(
        run("day_load_health", pitches=rows("game_date game_pk pitch_number", *pitches))
    ) == [
        (august_date(1), 1, 0, 0, "clean"),
        (august_date(2), 1, 1, 1, "loaded_twice"),
        (august_date(3), 2, 1, 1, "games_resent"),
        (august_date(4), 1, 0, 1, "stray_repeats"),
    ]


def test_plate_appearance_is_unfinished_only_if_no_pitch_has_an_event(run):
    pitches = rows(
        "at_bat_number pitch_number events",
        (1, 1),
        (1, 2, "walk"),
        (2, 1),
        (2, 2),
        (None, 1),
    )
    assert values(run("unfinished_plate_appearances", pitches=pitches)) == [
        (1, 2, august_date(1), 10, 2)
    ]


def test_ball_strike_audit_flags_invalid_counts_and_transitions(run):
    valid = [
        (1, 1, 0, 0, "foul"),
        (1, 2, 0, 1, "called_strike"),
        (1, 3, 0, 2, "foul"),
        (1, 4, 0, 2, "ball"),
    ]
    invalid = [
        (2, 1, 1, 0, "ball"),
        (2, 2, 2, 0, "ball"),
        (2, 3, 2, 1, "ball"),
        (3, 7, 4, 0, "ball"),
    ]
    pitches = rows(
        "at_bat_number pitch_number balls strikes description", *valid, *invalid
    )
    audit_df = run("ball_strike_audit", pitches=pitches)
    assert values(
        audit_df,
        "at_bat_number",
        "pitch_number",
        "expected_balls",
        "expected_strikes",
        "fault",
    ) == [
        (2, 1, 0, 0, "unexpected"),
        (2, 3, 3, 0, "unexpected"),
        (3, 7, None, None, "impossible"),
    ]


def test_each_injury_rule_detects_its_violation_and_passes_valid_season(run):
    violations = [
        {"playerid": None},
        {"date": None},
        {"injurysurgery": "Knee "},
        {"returndate": august_date(1)},
    ]
    injuries = [
        {"date": august_date(2), **overrides}
        for overrides in [
            *violations,
            {"retrodate": date(1969, 12, 31)},
            {"season": 2023},
        ]
    ]
    audit_rows = values(
        run("injury_rule_audit", injuries=injuries),
        "season",
        "row_count",
        "failing_rows",
        "passed",
    )
    assert audit_rows == [(2023, 1, 0, True)] * 5 + [(2024, 5, 1, False)] * 5


def test_duplicates_from_load_reports_only_keys_in_incoming_batch(run):
    pitches, feed = (
        rows("pitch_number", *zip(numbers)) for numbers in ([1, 2, 2], [1, 3, 3, 4])
    )
    duplicates_df = run("duplicates_from_load", pitches=pitches, pitch_feed=feed)
    assert values(duplicates_df, "pitch_number", "copies", "new_copies") == [
        (1, 2, 1),
        (3, 2, 2),
    ]


def test_reload_impact_counts_added_removed_and_changed_keys(run):
    columns = "game_date pitch_number batter"
    pitches = rows(
        columns,
        (august_date(20), 1),
        (august_date(20), 2),
        (august_date(20), 3),
        (august_date(21), 7),
    )
    feed = rows(
        columns,
        *[
            (datetime(2024, 8, day), *rest)
            for day, *rest in [(20, 1, 99), (20, 4), (21, 7)]
        ],
    )
    assert values(run("reload_impact", pitches=pitches, pitch_feed=feed)) == [
        (august_date(20), 1, 2, 1, -1)
    ]


def test_feed_lateness_uses_earliest_arrival_per_pitch(run):
    arrivals = [(1, 2), (1, 5), (2, 2), (3, 2), (4, 3), (None, 9)]
    feed = rows(
        "pitch_number landed_at",
        *[(number, datetime(2024, 9, day, 23)) for number, day in arrivals],
    )
    assert values(run("feed_lateness", pitch_feed=feed).drop("game_date")) == [
        (1, 3, 0.75, False),
        (2, 1, 1.0, True),
    ]


def test_leaderboard_revisions_skip_unparseable_pages(run):
    pages = rows(
        "html",
        [build_leaderboard_page((1, 5), (2, 3), (3, 1))],
        ["<h1>503"],
        [build_leaderboard_page((1, 5), (2, 1), (2, 3), (4, 2))],
    )
    revisions_df = run("leaderboard_revisions", leader_pages=pages)
    assert values(revisions_df, "player_id", "previous_page_id", "hit_change") == [
        (2, 1, 1.0),
        (3, 1, -1.0),
        (4, 1, 2.0),
    ]


def test_injury_validity_interval_ends_at_first_parseable_version_without_record(run):
    def build_payload(status):
        return json.dumps([{"season": 2020, "playerId": 1, "status": status}])

    versions = [
        ("v1", build_payload("out")),
        ("v2", "cut off"),
        ("v3", build_payload("out")),
        ("v4", "[]"),
        ("v5", build_payload("out")),
    ]
    history_df = run(
        "injury_version_history",
        injury_payloads=rows("loaddate body", *versions, ("v6", build_payload("back"))),
    )
    assert values(history_df, "valid_from", "valid_to", "status") == [
        ("v1", "v4", "out"),
        ("v5", "v6", "out"),
        ("v6", None, "back"),
    ]


def test_injury_field_profile_includes_all_well_formed_payloads(run):
    bodies = [
        '[{"A.b": 1, "n": {"x": 1, "x": 2}}]',
        '[{"A.b": "1"}, {"A.b": true, "A.b": null}, {"n": []}, {}]',
        "[1]",
    ]
    assert values(
        run("injury_field_profile", injury_payloads=rows("body", *zip(bodies)))
    ) == [
        (2020, "A.b", "a_b", 3, 2, 1, "number,string"),
        (2020, "n", "n", 2, 3, 0, "array,object"),
    ]


def test_parse_injury_dates_preserves_raw_values(run):
    dates = [
        '"7/4/21"',
        '"7/4/21"',
        '"12/31/69"',
        '"2/30/21"',
        '""',
        "null",
        "20210405.0",
        "1.50",
        "1e2",
    ]
    body = (
        "["
        + "".join(f'{{"season": 2020, "date": {text}}},' for text in dates)
        + '{"date": "1/1/20"}]'
    )
    parsed_df = (
        run("parse_injury_dates", injury_payloads=[{"body": body}])
        .filter("field = 'date'")
        .drop("field")
    )
    assert values(parsed_df) == [
        (None, "missing", None, 1),
        ("", "missing", None, 1),
        ("1.50", "bad", None, 1),
        ("12/31/69", "ok", date(1969, 12, 31), 1),
        ("1e2", "bad", None, 1),
        ("2/30/21", "bad", None, 1),
        ("20210405.0", "bad", None, 1),
        ("7/4/21", "ok", date(2021, 7, 4), 2),
    ]


def test_extra_columns_are_stored_with_inferred_types(run):
    records = rows(
        "season Rehab.Games active note",
        (2020, 2.0, True, "1"),
        (2020, None, False),
        (2020, "many", 3),
    )
    column_types_df = run(
        "type_further_columns",
        pitch_files=[
            {
                "body": "game_date,pitcher.1,wind,unused\n2019-04-01,7.0,1e1,\n2019-04-01,,2,\nbad,1,calm,"
            }
        ],
        injury_tokens=[{"run_date": august_date(26)}],
        injury_payloads=[{"body": json.dumps(records)}],
    )
    assert values(column_types_df) == [
        ("injuries", "active", "boolean", 2, 0, 1.0),
        ("injuries", "note", "string", 1, 1, None),
        ("injuries", "rehab_games", "int", 1, 1, 2.0),
        ("pitches", "pitcher_1", "bigint", 1, 1, 7.0),
        ("pitches", "wind", "double", 2, 0, 12.0),
    ]


def test_extra_column_type_inference_runs_on_every_dataset(spark, each_dir):
    assert all(
        row.filled_rows > 0
        for row in QUERIES["type_further_columns"](spark, each_dir).collect()
    )


def test_plate_appearance_uses_last_pitch_values_and_lists_pitch_types_in_order(run):
    pitches = [
        (10, "SL", 11, "walk"),
        (2, None, 10),
        (1, "FF", 10),
        (1, "CU", 10),
        (None, "CH", 10),
    ]
    appearances_df = run(
        "plate_appearances",
        pitches=rows("pitch_number pitch_type batter events", *pitches),
    )
    assert values(appearances_df) == [
        (1, 1, august_date(1), 11, 20, "walk", 3, "CU-?-SL")
    ]


def test_rolling_form_uses_thirty_day_window_and_deduplicates_appearances(run):
    outcomes = [
        (august_date(1), 1, "single"),
        (august_date(1), 1, "single"),
        (august_date(30), 2, "walk"),
        (august_date(31), 3, "strikeout"),
    ]
    pitches = rows(
        "game_date game_pk events game_type",
        *outcomes,
        (august_date(31), 4, "double", "S"),
        (august_date(15), 5),
    )
    assert values(run("batter_rolling_form", pitches=pitches).drop("batter")) == [
        (august_date(1), 1, 1, 1.0),
        (august_date(30), 2, 1, 0.5),
        (august_date(31), 2, 0, 0.0),
    ]


def test_injury_spells_merge_adjacent_and_nested_intervals(run):
    intervals = [
        (august_date(1), august_date(10)),
        (august_date(2), august_date(3)),
        (august_date(10), august_date(12)),
        (august_date(13), None),
        (august_date(20), august_date(19)),
    ]
    assert values(
        run("injury_spells", injuries=rows("date returndate", *intervals))
    ) == [
        (20, august_date(1), august_date(12), 11, 3, False),
        (20, august_date(13), date(2024, 9, 2), 20, 1, True),
    ]


def test_workload_lookback_window_excludes_injury_date(run):
    pitches = rows(
        "game_pk game_date",
        *[(day, august_date(day)) for day in (1, 2, 22, 23, 23, 30)],
    )
    injuries = rows(
        "playerid date pos",
        (20, august_date(30)),
        (21, august_date(30)),
        (10, august_date(30), "C"),
    )
    assert values(
        run("workload_before_injury", pitches=pitches, injuries=injuries)
    ) == [
        (20, august_date(30), 1, 3, 3, august_date(23)),
        (21, august_date(30), 0, 0, 0, None),
    ]


def test_quarantined_keys_are_missing_only_if_absent_from_other_tables(run):
    quarantined_at = datetime(2024, 9, 2, 1)
    redelivered_at = datetime(2024, 9, 2, 2)
    feed = rows(
        "pitch_number landed_at game_pk",
        *[(n, quarantined_at) for n in (1, 2, 3, 3, None)],
        (2, redelivered_at),
        (3, redelivered_at, 2),
    )
    assert values(run("query_held_deliveries", pitches=[{}, {}], pitch_feed=feed)) == [
        (1, 1, quarantined_at, 5, 3, 1)
    ]


def test_player_directory_uses_latest_name_per_source(run):
    directory_df = run(
        "player_directory",
        pitches=rows(
            "game_pk game_date batter pitcher",
            (1, august_date(1), 10, 20),
            (1, august_date(2)),
            (2, august_date(3), 20, None),
        ),
        injuries=rows(
            "season playername", (2022, "A"), (2023, "b"), (2023, "Z"), (2024, None)
        ),
        leader_pages=[{"html": build_leaderboard_page((10, 0, ""), (30, 0, None))}],
    )
    assert values(directory_df) == [
        (10, "", None, august_date(1), august_date(2), 1, 0, 0),
        (20, None, "Z", august_date(1), august_date(3), 1, 1, 3),
        (30, None, None, None, None, 0, 0, 0),
    ]


def test_registered_check_passes_only_if_all_tables_pass(run):
    pitches = [{"game_date": date(2024, 9, 1)}]
    injuries = rows("season", *zip(range(2019, 2023)))
    results_df = run(
        "run_registered_checks", pitches=pitches, pitch_feed=[{}, {}], injuries=injuries
    )
    assert results_df.count() == 8 and values(
        results_df.filter("NOT passed").drop("passed")
    ) == [
        ("duplicate_keys", "pitch_feed", 1, "3 out of 5 tests passed."),
        ("seasons_present", "injuries", 2, "3 out of 5 tests passed."),
    ]
