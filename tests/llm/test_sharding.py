"""Test shard assignment against a reference implementation that recursively splits hash buckets."""

import pytest

from scorebook.llm.sharding import HASH_BITS, assign_shards, row_hash, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, values


def assign_reference_shards(rows, max_bytes, shard_id=1, depth=0):
    """Return the expected shard assignment for each (hash, size) pair."""
    size = sum(size for _, size in rows)
    if size <= max_bytes or len(set(rows)) == 1:
        return [
            (hash_value, shard_id, depth, size, size > max_bytes)
            for hash_value, _ in rows
        ]
    buckets = [
        [row for row in rows if row[0] >> (HASH_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit in (0, 1)
        for row in assign_reference_shards(
            buckets[bit], max_bytes, 2 * shard_id + bit, depth + 1
        )
    ]


def test_splits_only_oversized_buckets(spark, without_broadcasts):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(seed, seed % 90) for seed in range(600)),
                prose(0, 50_000),
            ]
        )
    ]
    docs = create_df(
        spark, [*rows, *[(None, "the same row")] * 300], "doc_id bigint, text string"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs, "shard_id", "depth", "hash"), max_bytes=2000
    )
    sharded_df = sharded_df.withColumn("hash", row_hash(["doc_id", "text"]))
    sizes = [
        (hash_value, len((text or "").encode()))
        for hash_value, text in values(sharded_df, "hash", "text")
    ]
    actual = values(sharded_df, "hash", "shard_id", "depth", "shard_bytes", "oversized")
    assert len(actual) == len(rows) + 300 and actual == sorted(
        assign_reference_shards(sizes, 2000)
    )
    assert len({row[1] for row in actual if row[4]}) == 2


def test_adding_rows_only_splits_existing_shards(spark):
    docs = make_texts_df(spark, [prose(seed, 20) for seed in range(600)])
    before, after = (
        dict(values(assign_shards(df, 3000), "doc_id", "shard_id"))
        for df in (docs.limit(300), docs)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert len(set(after.values())) > len(set(before.values())) > 1


@pytest.mark.parametrize("limit, shards", [(4, 1), (3, 2)])
def test_shard_at_size_limit_is_not_split(spark, limit, shards):
    assert (
        len(
            set(
                values(
                    assign_shards(make_texts_df(spark, ["é", "ab"]), limit), "shard_id"
                )
            )
        )
        == shards
    )


@pytest.mark.parametrize("count", [0, 60])
def test_write_shards_preserves_all_rows(spark, tmp_path, count):
    docs = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, *map(prose, range(60))][:count])
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=8000)
    assert_same_rows(written_df.select("doc_id", "text", "`odd.name`"), docs)
    partition_dirs = {path.name for path in tmp_path.glob("shards/shard_id=*")}
    assert partition_dirs == {
        f"shard_id={shard_id}" for shard_id in values(written_df, "shard_id")
    }
