"""Audit tests using nine pitches, a synthetic HTML page and hand-computed expected results."""

from datetime import date

import pytest

from scorebook.plans.audits import queries as audits
from scorebook.plans.reports import queries as reports
from tests.support import values, write_data_dir

COLUMNS = (
    "game_pk",
    "at_bat_number",
    "pitch_number",
    "game_date",
    "game_type",
    "batter",
    "description",
    "events",
)
PITCHES = [
    (1, 1, 1, date(2022, 4, 7), "R", 10, "ball", None),
    (1, 1, 2, date(2022, 4, 7), "R", 10, "hit_into_play", "single"),
    (1, 2, 1, date(2022, 4, 7), "R", 20, "hit_into_play", "field_out"),
    (2, 1, 1, date(2022, 4, 8), "R", 10, "hit_into_play", "home_run"),
    *[(2, 2, 1, date(2022, 4, 8), "R", 30, "ball", None)] * 3,
    (3, 1, 1, date(2022, 10, 28), "W", 10, "hit_into_play", "double"),
    (4, 1, 1, date(2023, 3, 30), "R", 20, "hit_into_play", "triple"),
]
PAGE_HTML = (
    "<table><tr><th>Rk.</th><th>Year</th><th>Pitches</th></tr>"
    "<tr><td>1</td><td>2021</td><td><b>1,234</b><br></td></tr>"
    "<tr><td>2</td><td>2022</td><td>7</td></tr>"
    "<tr><td>3</td><td>2023</td><td>2</td></tr></table>"
    "<table><tr><td>footer</td></tr></table>"
    '<script>var data = [{"player_id":"10","player_name":"A","b_hit_into_play":"2","hit":2},'
    '{"player_id":20,"player_name":"B","b_hit_into_play":2,"hit":1},'
    '{"player_id":40,"player_name":"D","b_hit_into_play":1,"hit":null}];</script>'
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    pitches = [dict(zip(COLUMNS, pitch), game_year=pitch[3].year) for pitch in PITCHES]
    pages = {
        "total_pages": [{"html": PAGE_HTML}],
        "leader_pages": [{"html": PAGE_HTML, "season": 2022}],
    }
    return write_data_dir(tmp_path_factory.mktemp("example"), pitches=pitches, **pages)


def test_reports_count_only_regular_season_pitches(spark, folder):
    assert values(reports.pitches_by_year(spark, folder)) == [(2022, 7), (2023, 1)]
    expected = [(2022, 10, 2, 2), (2022, 20, 1, 0), (2022, 30, 0, 0), (2023, 20, 1, 1)]
    assert values(reports.batter_season_counts(spark, folder)) == expected


def test_date_range_is_inclusive_and_loaded_dates_are_sorted(spark, folder):
    assert (
        reports.pitches_in_range(
            spark, folder, date(2022, 4, 8), date(2022, 10, 28)
        ).count()
        == 5
    )
    date_rows = reports.loaded_dates(spark, folder, year=2022).collect()
    assert date_rows == sorted(date_rows)
    assert [day for scope, day in date_rows if scope == "year_type"] == [
        date(2022, 4, 7),
        date(2022, 4, 8),
    ]


def test_duplicate_audit_counts_each_duplicate_key_once(spark, folder):
    assert values(audits.duplicate_audit(spark, folder)) == [
        ("injuries", 0, True),
        ("pitches", 1, False),
    ]


def test_reconciles_years_present_in_both_sources_in_order(spark, folder):
    assert audits.reconcile_year_counts(spark, folder).collect() == [
        (2022, 7, 7, True),
        (2023, 2, 1, False),
    ]


def test_unlisted_batter_with_zero_counts_is_not_a_mismatch(spark, folder):
    assert values(audits.reconcile_batter_counts(spark, folder, season=2022)) == [
        (20, "B", 2.0, 1, 1.0, 0, "b_hit_into_play, hit"),
        (40, "D", 1.0, 0, 0.0, 0, "b_hit_into_play"),
    ]
    causes = audits.batter_mismatch_causes(spark, folder, season=2022)
    assert values(causes, "player_id", "cause") == [(20, "other"), (40, "not_loaded")]


def test_quality_gate_reports_all_failures(spark, folder):
    check_results = audits.quality_gate(spark, folder, season=2022)
    assert dict(values(check_results, "check_name", "failing_rows")) == {
        "duplicate_keys": 1,
        "year_counts": 1,
        "batter_counts": 2,
    }
    assert set(values(check_results, "summary")) == {"0 out of 3 tests passed."}
