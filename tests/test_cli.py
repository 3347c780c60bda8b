"""End-to-end CLI tests on a small league dataset with consistent sources and synthetic HTML pages."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from scorebook.cli import main
from scorebook.plans.audits import controls, queries
from scorebook.sources.dataset import read_table
from scorebook.sources.feed import write_landing_files
from scorebook.warehouse import Warehouse
from tests.support import values, write_data_dir

RUN_ARGS = ["--run-date", "2020-09-02", "--season", "2020"]
SINGLE = {"game_year": 2020, "description": "hit_into_play", "events": "single"}
LEADERBOARD_JSON = '[{"player_id": 10, "player_name": "Doe", "b_hit_into_play": "2", "hit": 2}, {"player_id": 11, "hit": 0}]'


@pytest.fixture
def league(tmp_path):
    return write_data_dir(
        tmp_path,
        pitches=[{**SINGLE, "game_date": date(2020, 8, 1)}],
        pitch_feed=[{**SINGLE, "game_pk": 2, "game_date": datetime(2020, 9, 1, 20)}],
        pitch_files=[{"body": "game_date,game_pk\n2019-04-01,3"}],
        injury_tokens=[{}],
        injury_payloads=[{"body": '[{"playerId": 10, "season": 2020}]'}],
        total_pages=[
            {
                "html": "<table><tr><th>Year<th>Pitches<tr><td>2020<td>2<tr><td>2015<td>9</table>"
            }
        ],
        leader_pages=[
            {"season": 2020, "html": f"var data = {LEADERBOARD_JSON};"},
            {"season": 2020, "url": "leaders/B", "html": "<h1>503"},
            {"season": 2019, "url": "leaders/not-audited", "html": "<h1>503"},
        ],
    )


@pytest.fixture
def run(warehouse, league):
    def run_command(name, *options, data=True):
        return main(
            [
                name,
                "--warehouse",
                warehouse.root,
                *(["--data", league] if data else []),
                *options,
            ]
        )

    assert run_command("adopt") == 0
    return run_command


def read_stored_game_pks(warehouse):
    return values(Warehouse(warehouse.spark, warehouse.root).pitches.read(), "game_pk")


def test_daily_run_succeeds_and_is_idempotent(run, warehouse, caplog):
    assert [run("daily", *RUN_ARGS), run("daily", *RUN_ARGS)] == [0, 0]
    assert read_stored_game_pks(warehouse) == [1, 2]
    assert values(warehouse.report("unreadable_leader_pages").read(), "url") == [
        "leaders/B"
    ]
    assert "unreadable_leader_pages" in caplog.text


def test_audit_runs_all_checks_and_prints_failures_without_modifying_data(
    run, warehouse, capsys
):
    assert run("audit", *RUN_ARGS) == 1
    stdout = capsys.readouterr().out
    assert "1 out of 3 tests passed." in stdout and "b_hit_into_play, hit" in stdout
    assert values(warehouse.report("year_counts").read()) == [(2020, 2, 1, False)]
    assert (warehouse.pitches.version, warehouse.injuries.version) == (1, 1)


def test_aborted_refresh_fails_the_run(run):
    assert run("load-day", "--day", "2020-09-01") == 0
    assert run("daily", "--run-date", "2020-09-03") == 1
    assert run("refresh-injuries", "--run-date", "2020-09-03") == 1


@pytest.mark.parametrize(
    "remedy, needs_data",
    [
        (["deduplicate"], False),
        (["restore", "--table", "pitches", "--version", "2"], False),
        (["reload", "--first-day", "2020-09-01", "--last-day", "2020-09-01"], True),
        (["merge-feed"], True),
    ],
)
def test_repair_commands_fix_duplicate_load(run, warehouse, remedy, needs_data):
    run("backfill", "--run-date", "2020-09-02")
    run("load-day", "--day", "2020-09-01")
    assert read_stored_game_pks(warehouse) == [1, 2, 2]
    assert run(*remedy, data=needs_data) == 0
    assert read_stored_game_pks(warehouse) == [1, 2]


def test_streaming_feed_and_exports_populate_table(
    spark, run, warehouse, league, tmp_path, capsys
):
    read_table(spark, league, "pitch_feed").write.parquet(str(tmp_path / "landing"))
    run("follow-feed", "--landing", str(tmp_path / "landing"), data=False)
    assert [run("backfill-exports"), run("backfill-exports", "--add-columns")] == [2, 0]
    assert [run("recover"), run("normalize", data=False)] == [0, 0]
    assert "game_year" in capsys.readouterr().out
    run("compact", "--table", "pitches", data=False)
    run("dates", data=False)
    run("dates", "--year", "2020", "--game-type", "S", data=False)
    assert capsys.readouterr().out.split() == ["2019-04-01", "2020-08-01", "2020-09-01"]


def test_cleared_table_is_reloaded_from_landing_files(
    spark, run, warehouse, league, tmp_path
):
    write_landing_files(
        read_table(spark, league, "pitch_feed"), str(tmp_path / "landing"), "csv"
    )
    run("clear", "--table", "pitches", data=False)
    run(
        "load-landed-day",
        "--landing",
        str(tmp_path / "landing"),
        "--format",
        "csv",
        "--day",
        "2020-09-01",
        data=False,
    )
    assert read_stored_game_pks(warehouse) == [2]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
@pytest.mark.parametrize(
    "command", [["load-landed-day", "--day", "2020-09-01"], ["follow-feed"]]
)
def test_extra_columns_in_landing_files_are_stored(
    spark, run, warehouse, league, tmp_path, command, file_format
):
    feed = read_table(spark, league, "pitch_feed").withColumns(
        {"bat.speed": lit(71.5), "wind": lit("calm")}
    )
    write_landing_files(feed, str(tmp_path / "landing"), file_format)
    options = ["--landing", str(tmp_path / "landing"), "--format", file_format]
    assert (
        run(*command, *options, "--column-types", '{"bat_speed": "double"}', data=False)
        == 0
    )
    assert values(warehouse.pitches.read(), "bat_speed", "wind") == [
        (None, None),
        (71.5, "calm"),
    ]


def test_quality_gate_includes_custom_keys_and_checks(run, warehouse, capsys):
    assert (
        run(
            "daily",
            *RUN_ARGS,
            "--checks",
            '{"batters_known": "SELECT * FROM pitches WHERE batter IS NULL"}',
        )
        == 0
    )
    assert (
        run(
            "audit",
            *RUN_ARGS,
            "--checks",
            '{"no_singles": "SELECT game_pk FROM pitches WHERE events > \'\'"}',
        )
        == 1
    )
    assert "3 out of 4 tests passed." in capsys.readouterr().out
    assert values(warehouse.report("no_singles").read(), "game_pk") == [1, 2]
    assert run("audit", *RUN_ARGS, "--keys", '{"leader_pages": ["team"]}') == 1


def test_sql_reads_current_quarantine_rows(spark, run, tmp_path):
    for _ in range(2):
        run("load-day", "--day", "2020-09-01")
    run("deduplicate", data=False)
    statement = "SELECT game_pk, reason FROM quarantine_removed_pitches JOIN pitches USING (game_pk)"
    run("sql", statement, "--output", str(tmp_path / "result"), data=False)
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [
        (2, "duplicate_key")
    ]


def test_adopt_with_rewrite_partitions_by_game_date(warehouse, league):
    assert (
        main(["adopt", "--warehouse", warehouse.root, "--data", league, "--rewrite"])
        == 0
    )
    assert [
        "game_date=2020-08-01" in path for path in warehouse.pitches.read().inputFiles()
    ] == [True]


# The second value is a synthetic SQL injection attempt.
@pytest.mark.parametrize("game_type, count", [("R", 1), ("S' OR '1' = '1", 0)])
def test_sql_parameters_are_bound_as_literals(spark, run, tmp_path, game_type, count):
    statement = "SELECT count(*) AS found FROM pitches WHERE game_type = :type"
    output_path = str(tmp_path / "result")
    run(
        "sql",
        statement,
        "--parameters",
        json.dumps({"type": game_type}),
        "--output",
        output_path,
        data=False,
    )
    assert values(spark.read.parquet(output_path)) == [count]


def test_named_query_runs_on_data_directory(spark, league, capsys):
    assert main(["query", "pitches_by_year", "--data", league]) == 0
    assert "2020" in capsys.readouterr().out


def test_audits_support_custom_tables_and_failing_unmatched_years(spark, league):
    assert values(
        queries.duplicate_audit(spark, league, {"leader_pages": ["team"]})
    ) == [("leader_pages", 1, False)]
    totals = queries.extract_year_totals(spark, league)
    comparison = controls.compare_years(
        read_table(spark, league, "pitches"), totals, how="full"
    )
    assert values(comparison) == [(2015, 9, None, False), (2020, 2, 1, False)]
