"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from scorebook.baseball import PITCH_KEY, has_complete_key
from scorebook.plans.audits.controls import extract_latest_leaderboards
from scorebook.sources.dataset import read_table
from scorebook.sources.feed import to_pitch_schema
from scorebook.storage.scratch import get_shared_folder
from scorebook.streaming import ingest, monitors, queries
from scorebook.streaming.runner import read_landing_stream
from scorebook.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    build_table_df,
    create_df,
    values,
)


@pytest.fixture
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "pitch_feed")


def with_quarantine(job):
    return lambda warehouse: partial(
        job, warehouse.pitches, warehouse.quarantine("rows")
    )


def read_quarantine(warehouse, name):
    return Warehouse(warehouse.spark, warehouse.root).quarantine(name).read()


def assert_one_row_per_new_key(inserted, feed, pitches):
    new_keys = (
        feed.filter(has_complete_key())
        .select(*PITCH_KEY)
        .subtract(pitches.select(*PITCH_KEY))
    )
    assert_same_rows(inserted.select(*PITCH_KEY), new_keys)
    assert inserted.exceptAll(to_pitch_schema(feed)).isEmpty()


def test_replayed_feed_inserts_one_row_per_new_key(spark, each_dir):
    feed, pitches = (
        read_table(spark, each_dir, name) for name in ("pitch_feed", "pitches")
    )
    assert_one_row_per_new_key(
        queries.stream_ingest_once_per_key(spark, each_dir), feed, pitches
    )


def test_streaming_counts_can_be_reconciled_with_newer_leaderboards(spark, warehouse):
    def build_leaderboard(hits):
        return create_df(
            spark,
            [(2024, 10, 0.0, hits)],
            "season long, player_id long, b_hit_into_play double, hit double",
        )

    counts = monitors.StreamingBatterCounts(warehouse, 2024)
    counts.start_from(
        build_table_df(spark, "pitches", {"events": "single"}), build_leaderboard(0.0)
    )
    assert values(counts.table.read(), "hit_actual", "hit_control", "diff") == [
        (1, 0.0, "hit")
    ]
    counts.compare_with(build_leaderboard(1.0))
    assert values(counts.table.read(), "hit_actual", "hit_control", "diff") == [
        (1, 1.0, "")
    ]


def test_append_all_compacts_small_files_across_micro_batches(
    spark, warehouse, tmp_path
):
    feed = build_table_df(spark, "pitch_feed", *[{}] * 20)
    feed.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "landing"))
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), feed.schema, files_per_batch=1
    )
    ingest.append_all(warehouse.pitches, stream)
    assert warehouse.pitches.last_batch("append_all") == 19
    assert values(warehouse.pitches.read(), "feed_id") == list(range(1, 21))
    assert len(warehouse.pitches.read().inputFiles()) <= 4


def test_duplicate_alerts_clean_up_scratch_tables(spark, warehouse, tmp_path):
    feed = build_table_df(spark, "pitch_feed", {}, {})
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    feed.write.parquet(str(tmp_path / "landing"))
    files_before = set(shared_dir.rglob("*.parquet"))
    monitors.raise_duplicate_alerts(
        warehouse, read_landing_stream(spark, str(tmp_path / "landing"), feed.schema)
    )
    assert values(monitors.get_alert_table(warehouse).read(), "copies") == [2]
    assert set(shared_dir.rglob("*.parquet")) == files_before
