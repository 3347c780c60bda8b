"""Tests that table writes are atomic and merges access only the affected partitions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import xxhash64

from scorebook.operators.schema import SchemaError
from scorebook.session import temporary_settings
from scorebook.storage import merge
from scorebook.storage.compaction import compact_files
from scorebook.storage.scratch import (
    checkpoint,
    new_scratch_path,
    scratch_tables,
    get_shared_folder,
)
from tests.support import create_df, values

MON, TUE, WED = (date(2024, 9, day) for day in (2, 3, 4))
INITIAL_ROWS = [(1, MON, "a"), (2, TUE, "b"), (3, None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *data: create_df(
        spark, list(data), "id bigint, day date, note string"
    )


def test_append_rejects_colliding_column_names(spark, warehouse):
    with pytest.raises(SchemaError, match="a_b"):
        warehouse.table("new").append(create_df(spark, [(1, 2)], "`a.b` int, A_B int"))


def test_compaction_skips_large_old_write_and_is_excluded_from_incremental_reads(
    spark, warehouse
):
    table = warehouse.table("numbers")
    table.append(spark.range(100_000))
    large_write_files = set(table.read().inputFiles())
    for _ in range(2):
        table.append(spark.range(1))
    table.compact(max_writes=2)
    assert len(
        set(table.read().inputFiles()) - large_write_files
    ) == 1 and large_write_files < set(table.read().inputFiles())
    assert table.read().count() == 100_002 and table.read_written_after(4).isEmpty()
    with pytest.raises(ValueError, match="compacted"):
        table.read_written_after(2)


def test_large_partition_is_compacted_into_multiple_files(spark, warehouse):
    table = warehouse.table("numbers")
    for batch in range(6):
        table.append(
            spark.range(batch * 5000, (batch + 1) * 5000).select(
                xxhash64("id").alias("number")
            )
        )
    assert values(
        compact_files(table, target_bytes=150_000), "files_before", "files_after"
    ) == [(6, 2)]
    assert table.read().distinct().count() == 30_000


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.pitches.read()


def test_insert_new_keys_reads_only_partitions_matching_batch_keys(warehouse, rows):
    table = warehouse.table("games", partition_by="day")
    table.append(rows((1, MON, "old"), (5, TUE, "between")))
    merge.insert_new_keys(table, rows((6, WED, "new")), ["id"])
    # Corrupt this partition so that any attempt to read it fails.
    Path(urlparse(table.read([TUE]).inputFiles()[0]).path).write_text("unreadable")
    merge.insert_new_keys(
        table, rows((1, WED, "again"), (6, MON, "again"), (9, WED, "new")), ["id"]
    )
    assert values(table.read([MON, WED])) == [
        (1, MON, "old"),
        (6, WED, "new"),
        (9, WED, "new"),
    ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert new_scratch_path(spark, "rows").startswith(get_shared_folder(spark))
    assert new_scratch_path(spark, "rows") != new_scratch_path(spark, "rows")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(urlparse(path).path)
            for path in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_settings_are_restored_on_context_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with temporary_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["3", "true"]
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
