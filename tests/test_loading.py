"""Tests for the side effects of pitch load and repair jobs on warehouse tables."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count, lit, when

from scorebook.baseball import PITCH_COLUMNS, PITCH_KEY, has_complete_key
from scorebook.operators.further_fields import FurtherTypes
from scorebook.operators.schema import SchemaError
from scorebook.plans.loading import days, deliveries, exports, queries, repairs
from scorebook.sources.dataset import read_table
from scorebook.sources.feed import write_landing_files, read_landed_day
from tests.support import assert_same_rows, build_table_df, task_metrics, values

DAY = date(2024, 9, 1)
# Synthetic export: one valid record, one with a non-numeric batter ID and one truncated record.
EXPORT_CSV = (
    "Game_Date,batter,wind.speed,des\r\n"
    '2019-04-01 00:00:00,7.0,12,"a, ""b""\nc"\r\n'
    "2019-04-01,seven,,\r\n"
    "2019-04-01\r\n"
)


def test_load_day_creates_table_and_preserves_extra_columns(spark, warehouse):
    timestamps = [
        datetime(2024, 9, 1),
        datetime(2024, 9, 1, 23, 59, 59, 999999),
        datetime(2024, 9, 2),
    ]
    feed = build_table_df(
        spark, "pitch_feed", *[{"game_date": timestamp} for timestamp in timestamps]
    )
    feed = feed.withColumn("bat.speed", lit(70.5))
    assert days.load_day(warehouse.pitches, feed, DAY)
    assert warehouse.pitches.read().columns == [*PITCH_COLUMNS, "bat_speed"]
    assert (
        values(warehouse.pitches.read(), "game_date", "bat_speed") == [(DAY, 70.5)] * 2
    )


def test_load_day_skips_batches_without_rows_or_dates(spark, warehouse):
    feed = build_table_df(spark, "pitch_feed", {})
    assert not days.load_day(warehouse.pitches, feed, date(2024, 1, 1))
    assert not days.load_day(warehouse.pitches, feed.drop("game_date"), DAY)
    assert not warehouse.pitches.exists()


def test_merge_quarantines_feed_rows_with_an_incomplete_key(spark, warehouse):
    repairs.merge_corrections(
        warehouse, build_table_df(spark, "pitch_feed", {}, {"pitch_number": None})
    )
    assert values(warehouse.quarantine("feed_rows").read(), "feed_id", "reason") == [
        (2, "incomplete_key")
    ]
    assert values(warehouse.pitches.read(), *PITCH_KEY) == [(1, 1, 1)]


def test_deduplication_keeps_most_complete_row_per_key(spark, warehouse):
    warehouse.pitches.append(
        build_table_df(spark, "pitches", {}, {"release_speed": 90.0}, {})
    )
    repairs.remove_duplicates(warehouse)
    assert values(warehouse.pitches.read(), "release_speed") == [90.0]


def test_repaired_table_has_original_rows_with_duplicate_counts(spark, each_dir):
    original = read_table(spark, each_dir, "pitches")
    repaired = queries.repair_duplicate_pitches(spark, each_dir)
    key_counts = (
        original.filter(has_complete_key())
        .groupBy(*PITCH_KEY)
        .agg(count("*").alias("copies"))
    )
    assert_same_rows(repaired.select(*PITCH_KEY, "copies"), key_counts)
    assert repaired.drop("copies").exceptAll(original).isEmpty()


def test_normalize_codes_rewrites_only_affected_partitions(spark, warehouse):
    raw_row = {
        "game_date": DAY,
        "game_year": None,
        "game_type": "r ",
        "events": "Single",
        "des": " Kept ",
    }
    warehouse.pitches.append(
        build_table_df(spark, "pitches", {}, {"game_date": DAY}, raw_row)
    )
    assert values(repairs.normalize_codes(warehouse), "column_name") == [
        "events",
        "game_type",
        "game_year",
    ]
    normalized_row = {"game_date": DAY, "events": "single", "des": " Kept "}
    assert_same_rows(
        warehouse.pitches.read(),
        build_table_df(spark, "pitches", {}, {"game_date": DAY}, normalized_row),
    )
    assert warehouse.pitches.partitions_changed_after(1) == [str(DAY)]
    assert (
        repairs.normalize_codes(warehouse).isEmpty() and warehouse.pitches.version == 2
    )
    log = warehouse.report("normalized_codes")
    assert values(log.read(), "table_version") == [1, 1, 1]


def test_missing_pitches_are_recovered_from_latest_matching_export(spark, warehouse):
    def build_export(batter):
        keys = ("1,1,1", "1,1,2", "1,1,", "2,1,1")
        records = [f"{key},2024-08-01,{batter}" for key in keys]
        return {
            "body": "\n".join(
                ["game_pk,at_bat_number,pitch_number,game_date,batter", *records]
            )
        }

    warehouse.pitches.append(build_table_df(spark, "pitches", {}))
    for _ in range(2):
        exports.recover_pitches(
            warehouse,
            build_table_df(spark, "pitch_files", build_export(12), build_export(11)),
        )
    assert values(warehouse.pitches.read(), *PITCH_KEY, "batter") == [
        (1, 1, 1, 10),
        (1, 1, 2, 11),
    ]


def test_recovered_pitches_match_target_schema(spark, warehouse):
    warehouse.pitches.append(
        build_table_df(spark, "pitches", {}).withColumn("bat_speed", lit(70.0))
    )
    body = "game_pk,at_bat_number,pitch_number,game_date,bat.speed,wind\n1,1,2,2024-08-01,71.5,calm"
    exports.recover_pitches(
        warehouse, build_table_df(spark, "pitch_files", {"body": body})
    )
    assert values(warehouse.pitches.read(), "pitch_number", "bat_speed") == [
        (1, 70.0),
        (2, 71.5),
    ]
    assert warehouse.pitches.read().columns == [*PITCH_COLUMNS, "bat_speed"]


def test_reload_that_nulls_extra_column_is_reported_as_change(spark, warehouse):
    existing = build_table_df(
        spark,
        "pitches",
        *[{"game_date": DAY, "pitch_number": number} for number in (1, 2, 3, 3)],
    )
    warehouse.pitches.append(
        existing.withColumn("bat_speed", when(col("pitch_number") == 1, 70.0))
    )
    days.reload_days(
        warehouse,
        build_table_df(spark, "pitch_feed", *[{"pitch_number": n} for n in (1, 2, 4)]),
        DAY,
        DAY,
    )
    changes = days.count_changes_by_day(warehouse.pitches, 1)
    assert values(
        changes, "keys_added", "keys_removed", "keys_changed", "row_change"
    ) == [(1, 1, 1, -1)]


@pytest.mark.parametrize(
    "job", [repairs.merge_corrections, repairs.merge_and_deduplicate]
)
def test_merging_the_same_feed_again_commits_nothing(spark, warehouse, job):
    warehouse.pitches.append(
        build_table_df(
            spark, "pitches", {}, {"game_pk": 2}, {"game_pk": 2, "batter": 11}
        )
    )
    for _ in range(2):
        job(
            warehouse,
            build_table_df(spark, "pitch_feed", {"release_speed": float("nan")}),
        )
    assert warehouse.pitches.version == 2


def test_deliveries_spanning_multiple_runs_are_revalidated_in_full(spark, warehouse):
    feed = build_table_df(
        spark, "pitch_feed", {}, {"game_pk": 2}, {"pitch_number": 2}, {"game_pk": 2}
    )
    deliveries.publish_deliveries(warehouse, feed.filter("feed_id <= 2"))
    audit = deliveries.publish_deliveries(warehouse, feed.filter("feed_id != 2"))
    assert values(audit, "game_pk", "row_count", "published") == [
        (1, 2, True),
        (2, 2, False),
    ]
    assert values(warehouse.table("published_pitches").read(), "feed_id") == [1, 3]
    quarantined = values(warehouse.quarantine("deliveries").read(), "feed_id", "reason")
    assert quarantined == [(2, "duplicate_key"), (4, "duplicate_key")]


def test_every_feed_row_is_published_or_quarantined_exactly_once(
    spark, warehouse, awkward_dir
):
    feed = read_table(spark, awkward_dir, "pitch_feed")
    for _ in range(2):
        audit = deliveries.publish_deliveries(warehouse, feed)
    published = warehouse.table("published_pitches").read()
    quarantined = warehouse.quarantine("deliveries").read()
    assert sorted(
        values(published, "feed_id") + values(quarantined, "feed_id")
    ) == values(feed, "feed_id")
    assert published.count() == sum(values(audit.filter("published"), "row_count")) > 0
    assert "incomplete_key" in values(quarantined, "reason")


def test_exports_keep_unknown_columns_and_quarantine_bad_records_once(spark, warehouse):
    files = build_table_df(
        spark,
        "pitch_files",
        {"body": EXPORT_CSV},
        {"body": "game_date,a.b,A_b\n2019-04-01,1,2"},
    )
    for _ in range(2):
        table = exports.load_exports(warehouse, files)
    loaded = values(table.read(), "file_id", "batter", "wind_speed", "des", "pitcher")
    assert loaded == [(1, 7, "12", 'a, "b"\nc', None)]
    assert values(warehouse.quarantine("export_records").read()) == [
        (1, "2019-04-01", "ragged_record"),
        (1, "2019-04-01,seven,,", "malformed batter"),
    ]


def test_declared_column_type_is_enforced_on_later_loads(spark, warehouse):
    files = build_table_df(
        spark,
        "pitch_files",
        *[{"body": f"game_date,Wind.Speed\n2019-04-01,{n}"} for n in ("12.0", 13, 1.5)],
    )
    exports.load_exports(
        warehouse, files.filter("file_id = 1"), FurtherTypes({"wind_speed": "int"})
    )
    assert values(exports.load_exports(warehouse, files).read(), "wind_speed") == [
        12,
        13,
    ]
    assert values(
        warehouse.quarantine("export_records").read(), "file_id", "reason"
    ) == [(3, "malformed wind_speed")]


def test_load_exports_handles_empty_reserved_and_special_character_headers(
    spark, warehouse
):
    files = build_table_df(
        spark,
        "pitch_files",
        {"body": "game_date,,_write,file_id,a`b c\n2019-04-01,1,2,3,4"},
    )
    row = exports.load_exports(warehouse, files).read().first()
    assert (row["file_id"], row["a`b c"], row["other_fields"]) == (
        1,
        "4",
        {"": "1", "_write": "2", "file_id": "3"},
    )


def test_export_backfill_evolves_schema_only_when_enabled(spark, warehouse):
    warehouse.pitches.append(build_table_df(spark, "pitches", {}))
    files = build_table_df(spark, "pitch_files", {"body": EXPORT_CSV})
    with pytest.raises(SchemaError, match="pitcher_1, bat_speed, wind_speed"):
        exports.backfill_exports(warehouse, files)
    assert exports.backfill_exports(warehouse, files, add_columns=True)
    assert not exports.backfill_exports(warehouse, files, add_columns=True)
    assert values(warehouse.pitches.read(), "wind_speed") == [None, "12"]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_read_landed_day_reads_only_requested_partition(spark, tmp_path, file_format):
    feed = build_table_df(
        spark,
        "pitch_feed",
        {"des": ' "x",\r\n\\\0 '},
        {"game_date": datetime(2024, 9, 2)},
    )
    landing_dir = str(tmp_path / "landing")
    write_landing_files(feed, landing_dir, file_format)
    landed = read_landed_day(spark, landing_dir, file_format, DAY, feed.schema)
    assert_same_rows(landed, feed.filter("feed_id = 1"))
    assert all(str(DAY) in path for path in landed.inputFiles())
    assert read_landed_day(
        spark, landing_dir, file_format, date(2020, 1, 1), feed.schema
    ).isEmpty()


def test_each_landed_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    partition_dir = tmp_path / "odd [name] 100%" / f"game_day={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text("feed_id,batter\n1,10\n")
    (partition_dir / "b.csv").write_text('Batter,"bat.speed",feed_id\r\n11,71.50,2\r\n')
    (partition_dir / "empty.csv").touch()
    landed = read_landed_day(
        spark,
        str(partition_dir.parent),
        "csv",
        DAY,
        build_table_df(spark, "pitch_feed").schema,
    )
    assert values(landed, "feed_id", "batter", "bat_speed", "des") == [
        (1, 10, None, None),
        (2, 11, "71.50", None),
    ]


def test_landed_csv_rows_are_read_once(spark, tmp_path):
    feed = build_table_df(spark, "pitch_feed", *[{}] * 500)
    write_landing_files(feed, str(tmp_path), "csv")
    with task_metrics(spark) as tasks:
        landed = read_landed_day(
            spark, str(tmp_path), "csv", DAY, feed.schema
        ).collect()
    assert len(landed) == 500
    assert (
        sum(task.inputMetrics().recordsRead() for task in tasks) == 501
    ), "the rows and their header"


def test_csv_header_detection_handles_edge_case_files(spark, tmp_path):
    # Synthetic test files, including empty and hidden ones.
    files = {
        "marked.csv": "\ufefffeed_id,höhe\n1,a\n1,a\n".encode(),
        "late.csv.gz": gzip.compress(b"\n\nbatter,feed_id\n,2\n"),
        "header_only.csv": b"feed_id,it's ${new}?",
        "blank.csv": b"\n  \r\n",
        "packed_nothing.csv.gz": gzip.compress(b""),
        "no_bytes.csv.gz": b"",
        "_hidden.csv": b"feed_id,unseen\n3,b\n",
    }
    partition_dir = tmp_path / f"game_day={DAY}"
    partition_dir.mkdir()
    for name, content in files.items():
        (partition_dir / name).write_bytes(content)
    schema = build_table_df(spark, "pitch_feed").select("feed_id", "batter").schema
    landed = read_landed_day(spark, str(tmp_path), "csv", DAY, schema)
    assert landed.columns == ["feed_id", "batter", "höhe", "it's ${new}?"]
    assert values(landed) == [
        (1, None, "a", None),
        (1, None, "a", None),
        (2, None, None, None),
    ]
