"""Tests for loading and validating injury reports. The malformed reports are synthetic."""

import json
from datetime import date

import pytest

from scorebook.operators.further_fields import FurtherTypes
from scorebook.plans.defaults import RUN_DATE
from scorebook.plans.injuries import queries
from scorebook.plans.injuries.refresh import (
    merge_changes,
    refresh,
    refresh_with_quarantine,
)
from scorebook.sources.dataset import read_table
from tests.support import assert_same_rows, build_table_df, values

FIRST_RUN_DATE = date(2020, 9, 2)
INJURY = {
    "playerId": "1",
    "season": 2020.0,
    "date": "7/4/20",
    "retrodate": "",
    "eligibledate": "12/31/69",
}


@pytest.fixture
def reports(spark):
    def build_tokens_and_payloads(*bodies):
        texts = [
            body if body is None or isinstance(body, str) else json.dumps(body)
            for body in bodies
        ]
        payloads = build_table_df(
            spark, "injury_payloads", *[{"body": text} for text in texts]
        )
        return build_table_df(spark, "injury_tokens", {}, {}), payloads

    return build_tokens_and_payloads


def test_refresh_casts_known_fields_and_stores_extra_fields(warehouse, reports):
    body = [INJURY, {"season": None, "date": "TBD", "ignored": 1}]
    assert (
        refresh(
            warehouse,
            *reports(body, [{"season": "2020", "Rehab.Games": 3}]),
            FIRST_RUN_DATE
        )
        == []
    )
    injuries_df = warehouse.injuries.read()
    assert "ignored" not in injuries_df.columns
    assert values(
        injuries_df,
        "playerid",
        "season",
        "date",
        "retrodate",
        "eligibledate",
        "rehab_games",
    ) == [
        (None, 2020, None, None, None, "3"),
        (1, 2020, date(2020, 7, 4), None, date(1969, 12, 31), None),
    ]


@pytest.mark.parametrize(
    "body, reason",
    [
        (None, "not a JSON array of objects"),
        ('[{"season": 2020}', "not a JSON array of objects"),
        ([{**INJURY, "date": "2/30/20", "playerId": 1.5}], "malformed playerid, date"),
        ([{**INJURY, "season": ""}], "malformed season"),
        (
            [{**INJURY, "playerId": "7.", "season": "2.02e3"}],
            "malformed playerid, season",
        ),
        ([{**INJURY, "PLAYERID": 2}], "two fields with one column name"),
    ],
)
def test_malformed_payload_aborts_refresh_and_is_reported(
    spark, warehouse, reports, caplog, body, reason
):
    warehouse.injuries.append(build_table_df(spark, "injuries", {"playerid": 99}))
    assert refresh(warehouse, *reports([INJURY], body), FIRST_RUN_DATE)
    assert (
        warehouse.injuries.version,
        values(warehouse.injuries.read(), "playerid"),
    ) == (1, [99])
    assert values(
        warehouse.report("damaged_payloads").read(), "payload_id", "reason"
    ) == [(2, reason)]
    assert "damaged_payloads" in caplog.text


def test_large_ids_do_not_lose_precision(warehouse, reports):
    refresh(
        warehouse,
        *reports('[{"season": 2020, "playerId": 9007199254740993.0}]'),
        FIRST_RUN_DATE
    )
    assert values(warehouse.injuries.read(), "playerid") == [9007199254740993]


def test_records_not_matching_declared_type_are_quarantined(warehouse, reports):
    records = [
        {"season": 2020, "Rehab.Games": games} for games in (3.0, None, "4", 2**31, [5])
    ]
    counts = refresh_with_quarantine(
        warehouse,
        *reports(records),
        FIRST_RUN_DATE,
        FurtherTypes({"rehab_games": "int"})
    )
    assert values(counts, "loaded", "quarantined") == [(2, 3)]
    assert values(warehouse.table("salvaged_injuries").read(), "rehab_games") == [
        None,
        3,
    ]


def test_successful_refresh_clears_previous_error_report(warehouse, reports):
    assert refresh(warehouse, *reports("<h1>503"), FIRST_RUN_DATE)
    assert not refresh(warehouse, *reports([INJURY]), FIRST_RUN_DATE)
    assert warehouse.report("damaged_payloads").read().isEmpty()


@pytest.mark.parametrize(
    "bodies, problem",
    [([], "no announced report of 2020"), ([[], [{}]], "hold no injuries")],
)
def test_missing_or_empty_reports_abort_the_refresh(
    warehouse, reports, bodies, problem
):
    assert problem in refresh(warehouse, *reports(*bodies), FIRST_RUN_DATE)[0]
    assert not warehouse.injuries.exists()


def test_quarantines_invalid_records_and_unparseable_payloads(warehouse, reports):
    records = [INJURY, INJURY, {"season": 2020, "date": "TBD"}, {}]
    refresh_with_quarantine(warehouse, *reports(records, "<h1>503"), FIRST_RUN_DATE)
    assert values(warehouse.table("salvaged_injuries").read(), "playerid") == [1, 1]
    assert values(
        warehouse.quarantine("injury_records").read(),
        "payload_id",
        "reason",
        "raw_text",
    ) == [
        (1, "malformed date", '{"season":2020,"date":"TBD"}'),
        (2, "not a JSON array of objects", "<h1>503"),
    ]


def test_merge_changes_matches_full_refresh_and_is_idempotent(
    spark, warehouse, sample_dir
):
    sources = [
        read_table(spark, sample_dir, name)
        for name in ("injury_tokens", "injury_payloads")
    ]
    merge_changes(warehouse.with_injuries(sample_dir), *sources, RUN_DATE)
    refreshed = queries.refresh_injuries(spark, sample_dir)
    assert_same_rows(
        warehouse.injuries.read().drop("loaddate"), refreshed.drop("loaddate")
    )
    version = warehouse.injuries.version
    assert merge_changes(warehouse, *sources, RUN_DATE).isEmpty()
    assert warehouse.injuries.version == version
    assert not warehouse.report("injury_changes").read().isEmpty()
