"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join, col, expr

from scorebook.llm import jaccard, links
from scorebook.llm.batches import map_texts
from scorebook.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from scorebook.storage.scratch import write_and_read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    prose,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_table, create_df, task_metrics, values


def brute_force(texts, width, threshold_percent):
    shingle_sets = []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted([component_ids[a], component_ids[b]])
            if low < high:
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


def make_near_duplicate(text, rng, n_edits):
    """Generate a near-duplicate by randomly replacing, deleting and inserting words."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(3)
    return " ".join(words)


def make_disjoint_texts(spark, n_docs, words):
    """Return a single-partition DataFrame of synthetic texts in which no two share a word."""
    text = array_join(
        expr(f"transform(sequence(1, {words}), word -> concat(id, '_', word))"), " "
    )
    return spark.range(n_docs, numPartitions=1).withColumn("text", text)


def test_five_word_shingles_match_brute_force_and_sql(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE_WEIGHT", 8000)
    rng = Random(0)
    long_text = prose(1, 30_000)
    shared_prefix = prose(2, 90)
    numbered_words = [f"w{i}" for i in range(130)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["a b c", "A  b\nC", "a b", "É", "é"],
        *[
            long_text,
            make_near_duplicate(long_text, rng, 300),
            long_text[:50_000] + prose(3, 20_000),
        ],
        *[" ".join(numbered_words[:size]) for size in range(1, 70)],
        *[" ".join(numbered_words[start : start + 60]) for start in range(0, 70, 5)],
        *[prose(4)] * 150,
        *[
            make_near_duplicate(prose(5, 150), rng, rng.randrange(6))
            for _ in range(200)
        ],
        *[f"{shared_prefix} {prose(100 + seed, 5 + seed % 30)}" for seed in range(100)],
        *[
            make_near_duplicate(
                prose(300 + seed // 3, 20 + seed // 3 * 7), rng, seed % 7
            )
            for seed in range(150)
        ],
    ]
    rng.shuffle(texts)
    docs = make_texts_df(spark, texts)
    clusters_df = cluster_by_jaccard(
        with_conflicting_columns(docs, "id", "item", "size", "component_id")
    )
    assert values(clusters_df) == brute_force(texts, 5, 80)
    assert_same_table(
        clusters_df.toArrow(), run_reference_sql("near_duplicate_documents", docs)
    )


def test_dense_small_sets_match_brute_force_without_broadcasts(
    spark, without_broadcasts, monkeypatch
):
    """A tiny vocabulary makes every posting list long. With one tile per set, only the index can produce candidate pairs."""
    monkeypatch.setattr(links, "TILE_WEIGHT", 1)
    rng = Random(1)
    texts = [
        " ".join(map(str, rng.sample(range(24), rng.randint(1, 14)))) for _ in range(90)
    ]
    assert values(
        cluster_by_jaccard(make_texts_df(spark, texts), width=1, percent=55)
    ) == brute_force(texts, 1, 55)


def test_allocates_probes_to_shortest_posting_lists(spark):
    schema = "item long, below int, spare int, segment int, key long, is_whole boolean, wholes long, deletions long"
    frequent = (0, 10, True, 900, 0)
    rare = (1, 11, True, 2, 0)
    deletion_variant = (1, 12, False, 1, 1)
    hits_df = create_df(
        spark,
        [(1, 0, 2, *entry) for entry in (frequent, rare, deletion_variant)],
        schema,
    )
    expected_df = hits_df.filter("segment = 1").selectExpr(
        "item", "xxhash64(key, true)"
    )
    assert values(jaccard._allocate_probes(hits_df)) == values(expected_df)


def test_task_size_stays_bounded_as_segment_count_grows(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_KEYS_PER_TASK", 5000, raising=False)
    docs = make_disjoint_texts(spark, 40 * spark.sparkContext.defaultParallelism, 1000)
    scheme = jaccard._Scheme(1, 80)
    metadata_df = map_texts(
        docs,
        scheme.describe,
        "id long, size long, fingerprint binary, allowances array<int>",
    )
    members_df = write_and_read(metadata_df.withColumn("item", col("id")))
    with task_metrics(spark) as tasks:
        assert values(jaccard._prefilter_candidates(docs, members_df, scheme)) == []
    large_tasks = [
        task for task in tasks if task.shuffleWriteMetrics().recordsWritten() > 10_000
    ]
    assert large_tasks and not any(
        task.peakExecutionMemory() for task in large_tasks
    ), "segments are passed on as they are made"
    shuffle_tasks = [
        task for task in tasks if task.shuffleWriteMetrics().recordsWritten()
    ]
    assert max(task.shuffleReadMetrics().recordsRead() for task in shuffle_tasks) < 7500


def test_index_entries_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_KEYS_PER_TASK", 5000, raising=False)
    items_df = make_disjoint_texts(spark, 30, words=1000).selectExpr(
        "id AS item", "text", "0 AS below"
    )
    with task_metrics(spark) as tasks:
        jaccard._index_hits(write_and_read, items_df, jaccard._Scheme(1, 80))
    assert max(task.inputMetrics().recordsRead() for task in tasks) == 5000


def test_segment_shared_within_batch_is_emitted_once_with_null_item():
    batch = pa.record_batch(
        {"id": range(102), "text": [*["same words"] * 100, "", "other words"]}
    )
    segments = jaccard._Scheme(5, 80).filled_segments(batch)
    assert [item for _, items, _ in segments for item in items.tolist()] == [101, None]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (-5, prose(1)),
        (7, prose(1).upper().replace("É", "é")),
        (8, prose(2)),
        (8, prose(2)),
        (None, prose(3)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (9, None), (2**62, "")], "doc_id bigint, text string"),
        "id",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [-5, 8, 9, 2**62]


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_by_jaccard(make_texts_df(spark, []))
    assert clusters_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert clusters_df.isEmpty()


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_texts_df(spark, []), percent=0)
