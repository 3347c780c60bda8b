"""Tests for the generic operators against brute-force reference results."""

import math
import statistics
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from scorebook.operators.checks import Check, verdicts
from scorebook.operators.components import connected_components
from scorebook.operators.effects import fit_crossed_effects
from scorebook.operators.further_fields import FurtherTypes, promote_fields
from scorebook.operators.joins import as_of_join, interval_join, semi_join_with_pushdown
from scorebook.operators.profile import aggregate_with_median
from scorebook.operators.sequences import find_sequence_gaps, with_previous_row
from tests.support import create_df, values


def day(offset):
    return date(1970, 1, 1) + timedelta(days=offset)


@pytest.mark.parametrize("max_listed", [1, 50])
@pytest.mark.parametrize(
    "wanted, selected",
    [([(1, "a"), (2, "b"), (1, None)], [(1, "a"), (1, "a")]), ([], [])],
)
def test_semi_join_returns_same_rows_via_filter_or_join(
    spark, max_listed, wanted, selected
):
    df = create_df(
        spark, [(1, "a"), (1, "a"), (1, "b"), (1, None)], "id int, tag string"
    )
    assert (
        values(
            semi_join_with_pushdown(
                df, create_df(spark, wanted, "id int, tag string"), max_listed
            )
        )
        == selected
    )


def test_interval_join_finds_every_covering_interval(spark):
    rng = Random(0)
    points = [(rng.randrange(3), day(rng.randrange(-99, 99))) for _ in range(200)]
    intervals = [
        (rng.randrange(3), day(rng.randrange(-99, 99)), day(rng.randrange(-99, 99)))
        for _ in range(40)
    ]
    intervals.append((0, date(1900, 1, 1), date.max))
    joined = interval_join(
        create_df(spark, [*points, (None, day(0)), (1, None)], "id int, day date"),
        create_df(
            spark,
            [*intervals, (1, None, day(9))],
            "id int, first_day date, last_day date",
        ),
        "id",
        "day",
    )
    assert values(joined) == sorted(
        (point_key, point_date, start, end)
        for point_key, point_date in points
        for interval_key, start, end in intervals
        if point_key == interval_key and start <= point_date <= end
    )


@pytest.mark.parametrize(
    "forward, nearest", [(False, [None, 5, 5, 9]), (True, [5, 5, 9, None])]
)
def test_as_of_join_matches_nearest_event(spark, forward, nearest):
    probes = create_df(
        spark, [(1, day(offset)) for offset in (4, 5, 6, 10)], "id int, asked date"
    )
    events = create_df(
        spark,
        [(1, day(5), 5), (1, day(9), 9), (2, day(6), 6)],
        "id int, seen date, mark int",
    )
    joined = as_of_join(probes, col("asked"), events, "seen", "id", forward)
    assert [mark for _, mark in values(joined, "asked", "mark")] == nearest


def test_previous_row_is_found_across_range_partitions_of_skewed_key(spark):
    positions = Random(0).sample(range(10_000), 900)
    df = create_df(
        spark,
        [("hot", pos) for pos in positions] + [("a", 1), ("z", 1)],
        "key string, at int",
    )
    expected_skewed = [
        ("hot", pos, prev_pos) for prev_pos, pos in pairwise([None, *sorted(positions)])
    ]
    result = with_previous_row(df, ["key"], ["at"])
    assert values(result, "key", "at", "previous.at") == [
        ("a", 1, None),
        *expected_skewed,
        ("z", 1, None),
    ]


def test_sequence_gaps_are_found_across_bitmap_word_and_bucket_boundaries(spark):
    rng = Random(0)
    numbers_by_key = {
        key: set(rng.sample(range(1, 200), rng.choice([1, 30, 195, 199])))
        for key in range(20)
    }
    numbers_by_key[20] = {63, 64, 65, 128, 2**63 - 1}
    numbers_by_key[21] = {2**22, 2**22 + 1, 2**22 + 70, 2**23 + 3, 2**23 + 5}
    numbers_by_key[22] = {2**22 + 2}
    rows = [
        (key, number)
        for key, numbers in numbers_by_key.items()
        for number in [*numbers, *numbers, 0, -(2**63), None]
    ]
    expected = [
        (key, low + 1, high - 1)
        for key, numbers in numbers_by_key.items()
        for low, high in pairwise([0, *sorted(numbers)])
        if high > low + 1
    ]
    assert (
        values(
            find_sequence_gaps(
                create_df(spark, rows, "key int, n bigint"), ["key"], "n"
            )
        )
        == expected
    )


def test_medians_are_exact_for_rounded_and_arbitrary_values(spark):
    rng = Random(0)
    groups = {
        "tenths": [round(rng.gauss(90, 3), 1) for _ in range(500)],
        "dense": [90 + rng.random() / 1e9 for _ in range(5000)] + [-1e300, 1.7e308],
        "odd count": [rng.random() for _ in range(101)],
        "neighbours": [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 2)],
        "one value": [0.123] * 4,
    }
    rows = [
        (key, value)
        for key, numbers in groups.items()
        for value in [*numbers, math.nan, math.inf, None]
    ]
    df = create_df(
        spark, [*rows, ("none", math.nan), (None, 1.0)], "key string, value double"
    )
    expected = {key: statistics.median(numbers) for key, numbers in groups.items()}
    assert dict(values(aggregate_with_median(df, ["key"], "value"))) == {
        **expected,
        "none": None,
    }


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(0).sample(range(-500, 500), 600)
    edges = [(1, *pair) for pair in pairwise(chain)] + [
        (2, 7, spoke) for spoke in range(100)
    ]
    edges += [(1, 900, 900), (1, 901, None), (3, 7, 8), (3, 8, 7)]
    expected = [(1, vertex, min(chain), 600) for vertex in sorted(chain)] + [
        (1, 900, 900, 1)
    ]
    expected += [(2, vertex, 0, 100) for vertex in range(100)] + [
        (3, 7, 7, 2),
        (3, 8, 7, 2),
    ]
    df = create_df(spark, edges, "year int, a int, b int")
    assert values(connected_components(df, ["year"], "a", "b")) == expected


@pytest.mark.parametrize(
    "penalty, can_broadcast", [(100, True), (1, True), (100, False)]
)
def test_crossed_effects_match_a_dense_solve(request, spark, penalty, can_broadcast):
    if not can_broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = Random(0)
    batters = [rng.choice([0, rng.randrange(8)]) for _ in range(6000)]
    rows = [
        (batter, (batter + rng.randrange(2)) % 7, rng.random() < 0.1 + batter / 10)
        for batter in batters
    ]
    players = [("batter", player_id) for player_id in range(8)] + [
        ("pitcher", player_id) for player_id in range(7)
    ]
    matchups = [
        (("batter", batter), ("pitcher", pitcher)) for batter, pitcher, _ in rows
    ]
    design = np.array(
        [[player in matchup for player in players] for matchup in matchups], float
    )
    hits = np.array([hit for *_, hit in rows], float)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(players)),
        design.T @ (hits - hits.mean()),
    )

    df = create_df(
        spark, [*rows, (None, 1, True)], "batter int, pitcher int, hit boolean"
    )
    fitted = values(fit_crossed_effects(df, "batter", "pitcher", col("hit"), penalty))
    assert [row[:3] for row in fitted] == [
        (*player, count) for player, count in zip(players, design.sum(axis=0))
    ]
    assert [row[3] for row in fitted] == pytest.approx(
        design.T @ hits / design.sum(axis=0)
    )
    assert [row[4] for row in fitted] == pytest.approx(
        hits.mean() + effects, abs=1e-9, rel=0
    )


def create_fields_df(spark, *rows):
    return create_df(
        spark,
        rows,
        "id int, other_fields map<string,string>, text_fields array<string>",
    )


def test_promote_fields_leaves_conflicting_and_reserved_names_in_map(spark):
    df = create_fields_df(
        spark, (1, {"a": "1", "id": "2", "_z": "3"}, []), (2, {"a": "4"}, [])
    )
    assert [row.asDict() for row in promote_fields(df).orderBy("id").collect()] == [
        {"id": 1, "other_fields": {"id": "2", "_z": "3"}, "a": "1"},
        {"id": 2, "other_fields": {}, "a": "4"},
    ]
    assert promote_fields(df.filter("id = 2")).columns == ["id", "a"]


def test_promote_fields_has_no_column_limit(spark):
    fields = {f"field_{number:03d}": str(number) for number in range(510)}
    assert promote_fields(
        create_fields_df(spark, (1, fields, []))
    ).first().asDict() == {"id": 1, **fields}


def test_promote_fields_infers_first_type_compatible_with_all_values(spark):
    first = {
        "flag": "TRUE",
        "count": "1.0",
        "huge": "1",
        "rate": "1",
        "mixed": "true",
        "quoted": "1",
        "small": "7",
    }
    second = {
        "flag": "false",
        "count": None,
        "huge": str(2**63),
        "rate": "1e2",
        "mixed": "1",
        "quoted": "2",
    }
    typed = promote_fields(
        create_fields_df(spark, (1, first, []), (2, second, ["quoted"])),
        FurtherTypes({"small": "int"}, True),
    )
    assert typed.schema.simpleString() == (
        "struct<id:int,small:int,count:bigint,flag:boolean,huge:double,mixed:string,quoted:string,rate:double>"
    )
    assert values(typed) == [
        (1, 7, 1, True, 1.0, "true", "1", 1.0),
        (2, None, None, False, 2.0**63, "1", "2", 100.0),
    ]


def test_verdicts_pass_empty_reports_and_fail_null_results(spark):
    reports = {"empty": [], "good": [(True,)], "unknown": [(True,), (None,), (False,)]}
    checks = [
        Check(name, create_df(spark, rows, "passed boolean"), f"{name} failed")
        for name, rows in reports.items()
    ]
    assert values(verdicts(checks)) == [
        ("empty", 0, True, None, "2 out of 3 tests passed."),
        ("good", 0, True, None, "2 out of 3 tests passed."),
        ("unknown", 2, False, "unknown failed", "2 out of 3 tests passed."),
    ]
