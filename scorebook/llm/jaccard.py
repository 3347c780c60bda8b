"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Similar sets differ in at most H shingles. Shingles are hash-partitioned into segments, whose number
depends on the set's size band. Probing a segment at level 1 finds the sets with an identical segment;
level 2 also finds those whose segment differs by one shingle. If a set's probe levels sum to H + 1,
the pigeonhole principle guarantees that every similar set is found. Each set allocates its probes to
the shortest posting lists, which avoids segments dominated by boilerplate. The method follows Deng,
Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    posexplode,
    when,
    xxhash64,
)

from scorebook.functions.columns import column
from scorebook.llm import arrays, links
from scorebook.llm.batches import Columns, map_texts, sanitize_text
from scorebook.llm.tables import deduplicate_by_id
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.session import temporary_settings
from scorebook.storage.scratch import CheckpointFn, scratch_tables, write_and_read

# Minimum set size of each band. A pair is searched for in the band of its smaller set.
_SIZE_BAND_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))
_COLUMNS_PER_PRODUCT = 2048
# Most keys are unique, so a task that groups by key holds nearly all its rows in memory, at about 100 bytes each.
_KEYS_PER_TASK = 500_000
_STORED_KEY_BYTES = 8
# Use small chunks because shingles and segments take dozens of times more memory than the source text.
_map_sets = partial(map_texts, chunk_bytes=1 << 19)


def cluster_by_jaccard(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of ``width`` words after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent`` / 100. ``n_links`` counts a document's matches, including exact duplicates, and
    ``component_id`` is the smallest id in its connected component. There are no false negatives, and
    every link is verified against the actual words.

    Null and blank texts have no shingles and match nothing. Long texts are not truncated. Rows with a
    null id are dropped, the rest are deduplicated by id, and other columns are ignored. Empty input
    returns an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    scheme = _Scheme(width, percent)
    texts = deduplicate_by_id(
        docs.select(column(id_column).cast("long").alias("id"), sanitize_text(text)),
        "id",
    )
    with scratch_tables(docs.sparkSession) as materialize:
        set_stats = _map_sets(
            texts,
            scheme.describe,
            "id long, size long, fingerprint binary, allowances array<int>",
        )
        members = links.group_exact_duplicates(materialize, set_stats)
        unique_sets = members.filter("id = item").drop("id")

        item_bands = materialize(_prefilter_candidates(texts, members, scheme))
        candidate_ids = broadcast_materialized_if_small(
            item_bands.select(col("item").alias("id"))
        )
        candidates = materialize(
            texts.join(candidate_ids, "id", "left_semi")
            .withColumnRenamed("id", "item")
            .join(unique_sets, "item")
        )
        hits = _index_hits(
            materialize,
            candidates.select("item", "text").join(item_bands, "item"),
            scheme,
        )

        tiles = links.assign_tiles(materialize, hits, candidates)
        postings = hits.filter("below = 0").select(
            "item", xxhash64("key", "is_whole").alias("key")
        )
        pairs = links.find_candidate_tile_pairs(
            materialize, _allocate_probes(hits), postings, tiles
        )
        verified = links.verify_tile_pairs(
            materialize,
            pairs,
            tiles,
            candidates.withColumnRenamed("text", "payload"),
            scheme.compare,
        )
        clusters = links.with_components(members, verified).withColumnsRenamed(
            {"size": "n_shingles"}
        )
        return write_and_read(
            clusters.select(
                col("id").alias(id_column), "n_shingles", "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_by_jaccard`` cluster, with all of its columns.

    Texts without words are all retained. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs, id_column)
    clusters = cluster_by_jaccard(docs, id_column, text, width, percent)
    duplicates = clusters.filter(column(id_column) != col("component_id")).select(
        column(id_column)
    )
    return docs.join(
        broadcast_materialized_if_small(duplicates), id_column, "left_anti"
    ).select(*map(column, docs.columns))


def _prefilter_candidates(
    texts: DataFrame, members: DataFrame, scheme: "_Scheme"
) -> DataFrame:
    """Return the size bands in which each ``item`` may have a match, as offsets ``below`` its own band.

    A set with more than H unshared segments cannot have a match. This prunes most documents with one
    aggregation and avoids building their deletion neighbourhoods, which take one row per shingle. Segments
    are repartitioned before grouping; otherwise a task would hold every segment of its input split in memory.
    """
    item_bands = members.filter("id = item").select(
        "item", posexplode("allowances").alias("below", "allowance")
    )
    unique_texts = texts.join(
        broadcast_materialized_if_small(members.filter("id != item").select("id")),
        "id",
        "left_anti",
    )
    segments = _map_sets(
        unique_texts, scheme.filled_segments, "key long, item long, below int"
    )
    by_key = segments.repartition(
        _prefilter_partition_count(item_bands), "key"
    ).groupBy("key")
    key_stats = by_key.agg(
        count("*").alias("n"), *[F.min(c).alias(c) for c in ("item", "below")]
    )
    unshared_counts = (
        key_stats.filter("n = 1 AND item IS NOT NULL").groupBy("item", "below").count()
    )
    with_counts = item_bands.join(unshared_counts, ["item", "below"], "left")
    return with_counts.filter(coalesce("count", lit(0)) <= col("allowance")).select(
        "item", "below"
    )


def _prefilter_partition_count(item_bands: DataFrame) -> int:
    """Estimate the partitions needed for all segments. A set in the middle of its band has 1.5 H + 4 segments."""
    num_segments = item_bands.agg(F.sum(1.5 * col("allowance") + 4)).first()[0] or 0
    return max(
        int(num_segments // _KEYS_PER_TASK) + 1,
        item_bands.sparkSession.sparkContext.defaultParallelism,
    )


def _index_hits(
    materialize: CheckpointFn, candidates: DataFrame, scheme: "_Scheme"
) -> DataFrame:
    """Return the segments and one-deletion neighbours that match another set's, with their posting list lengths.

    A set is indexed only in its own band; in lower bands it only probes.
    """
    is_whole = col("is_whole")
    is_indexed = col("below") == 0
    # Entries are ten times larger in task memory than in Parquet, so write small files and read small splits.
    small_split_settings = {
        "spark.sql.files.maxRecordsPerFile": str(_KEYS_PER_TASK),
        "spark.sql.files.maxPartitionBytes": str(_KEYS_PER_TASK * _STORED_KEY_BYTES),
    }
    with scratch_tables(
        candidates.sparkSession
    ) as materialize_temp, temporary_settings(
        candidates.sparkSession, small_split_settings
    ):
        schema = (
            "key long, item long, below int, segment int, spare int, is_whole boolean"
        )
        entries = materialize_temp(_map_sets(candidates, scheme.index_entries, schema))
        key_stats = entries.groupBy("key").agg(
            count_if(is_indexed & is_whole).alias("wholes"),
            count_if(is_indexed & ~is_whole).alias("deletions"),
            F.min("item").alias("first"),
            (bool_or(is_whole) & (count("*") > 1)).alias("is_met"),
        )
        return materialize(
            entries.join(
                materialize_temp(
                    key_stats.filter("is_met AND wholes + deletions > 0").drop("is_met")
                ),
                "key",
            )
        )


def _allocate_probes(hits: DataFrame) -> DataFrame:
    """Return the posting list keys that each ``item`` probes at its H + 1 cheapest levels.

    Levels without a hit cost nothing, so it is enough to drop the ``spare`` most expensive ones. The cost
    of level 2 includes that of level 1, so level 1 is never dropped first.
    """
    is_whole = col("is_whole")
    lookups = hits.withColumn(
        "level", explode(when(is_whole, lit([1, 2])).otherwise(lit([2])))
    )
    probes_whole = (col("level") == 1) | ~is_whole
    self_matches = (is_whole & (col("below") == 0)).cast("int")
    cost = when(probes_whole, col("wholes") - self_matches).otherwise(col("deletions"))
    lookups = lookups.withColumns(
        {"key": xxhash64("key", probes_whole), "cost": cost}
    ).repartition("item", "below")

    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("item", "below", "segment").orderBy("level")
    )
    rank_window = Window.partitionBy("item", "below").orderBy(
        desc("price"), desc("level"), "segment"
    )
    ranked = lookups.withColumn("price", cumulative_cost).withColumn(
        "rank", dense_rank().over(rank_window)
    )
    return ranked.filter("rank > spare AND cost > 0").select("item", "key")


@dataclass(frozen=True)
class _Scheme:
    """Per-chunk shingling, indexing and verification for a given shingle width and similarity threshold."""

    width: int
    percent: int

    def describe(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each set's size, its fingerprint and the maximum distance to a match in each of its bands."""
        hashes, sizes = self._hashed_sets(chunk["text"])
        spans = pairwise(arrays.sizes_to_offsets(sizes))
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[start:stop]) if start < stop else None
            for start, stop in spans
        ]
        band_counts = self._band_counts(sizes)
        size = np.repeat(sizes, band_counts)
        band_offset = arrays.positions_in_runs(band_counts)
        max_distances = np.where(
            band_offset == 0,
            self._distance_to_larger(size),
            self._distance_to_smaller(size, band_offset),
        )
        yield chunk["id"], sizes, fingerprints, pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(band_counts), max_distances
        )

    def filled_segments(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each set's non-empty segments, for its own band and every band that could hold a smaller match.

        A segment shared by several sets in the chunk is emitted once with a null item, so that boilerplate
        does not create hot keys.
        """
        hashes, sizes = self._hashed_sets(chunk["text"])
        band_counts = self._band_counts(sizes)
        for band_offset in range(band_counts.max()):
            in_band = band_counts > band_offset
            keys, segment_idx, counts = self._segments(
                hashes[np.repeat(in_band, sizes)], sizes[in_band], band_offset
            )
            is_nonempty = np.bincount(segment_idx, minlength=len(keys)) > 0
            items = np.repeat(chunk["id"].to_numpy()[in_band], counts)[is_nonempty]
            keys = keys[is_nonempty].view(np.int64)
            is_unique = arrays.occurrence_counts(keys) == 1
            yield keys[is_unique], items[is_unique], np.full(
                is_unique.sum(), band_offset
            )
            shared_keys = np.unique(keys[~is_unique])
            yield shared_keys, pa.nulls(len(shared_keys), pa.int64()), np.full(
                len(shared_keys), band_offset
            )

    def index_entries(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield all segments of each set in the band given by its row, plus their one-deletion neighbours."""
        hashes, sizes = self._hashed_sets(chunk["text"])
        band_offset = chunk["below"].to_numpy()
        keys, segment_idx, counts = self._segments(hashes, sizes, band_offset)
        slack = 2 * counts - self._distance_to_smaller(sizes, band_offset) - 1
        item, band_offset, slack = (
            np.repeat(values, counts)
            for values in (chunk["item"].to_numpy(), band_offset, slack)
        )
        metadata = [item, band_offset, arrays.positions_in_runs(counts), slack]
        yield keys.view(np.int64), *metadata, np.ones(len(keys), bool)
        yield (keys[segment_idx] - hashes).view(np.int64), *[
            values[segment_idx] for values in metadata
        ], np.zeros(len(segment_idx), bool)

    def compare(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the pairs that meet the similarity threshold.

        Intersection sizes are computed as products of the incidence matrix of texts by shared shingles.
        """
        words, counts = self._words(texts)
        shingles, sizes = _distinct_per_text(
            arrays.window_ids(words, self.width, counts), counts
        )
        is_shared = arrays.occurrence_counts(shingles) > 1
        order = np.argsort(shingles[is_shared])
        rows = np.repeat(np.arange(len(texts)), sizes)[is_shared][order]
        columns = np.cumsum(np.diff(shingles[is_shared][order], prepend=-1) > 0)
        splits = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT)) + 1
        overlap = np.zeros((len(left), len(right)), np.int64)
        for block_rows, block_columns in zip(
            np.split(rows, splits), np.split(columns % _COLUMNS_PER_PRODUCT, splits)
        ):
            incidence = np.zeros(
                (len(texts), block_columns.max(initial=0) + 1), np.float32
            )
            incidence[block_rows, block_columns] = 1
            overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
        return 100 * overlap >= self.percent * (
            sizes[left, None] + sizes[right] - overlap
        )

    def _words(self, texts: pa.Array) -> tuple[arrays.TokenizedTexts, np.ndarray]:
        words = arrays.split_words(pc.ascii_lower(texts))
        return words, np.maximum(words.per_text - self.width + 1, words.per_text > 0)

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = self._words(texts)
        word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        hashes = np.zeros(counts.sum(), np.uint64)
        for symbols in arrays.window_columns(
            word_hashes[words.ids], words, self.width, counts
        ):
            hashes = hashes * arrays.GOLDEN_RATIO_64 + symbols
        return _distinct_per_text(arrays.hash64(hashes), counts)

    def _segments(
        self, hashes: np.ndarray, sizes: np.ndarray, band_offset: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the key of each segment, the segment index of each shingle and the segment count of each set.

        A key is a sum of hashes, so deleting a shingle is a subtraction. There are 25% more segments
        than the pigeonhole principle requires, which leaves slack to skip those with long posting lists.
        """
        bands = _size_band(sizes) - band_offset
        counts = self._distance_to_larger(_SIZE_BAND_BOUNDS[bands + 1] - 1) * 5 // 4 + 4
        local_idx = ((hashes >> 32) * np.repeat(counts.astype(np.uint64), sizes)) >> 32
        segment_idx = np.repeat(
            arrays.sizes_to_offsets(counts)[:-1], sizes
        ) + local_idx.view(np.int64)
        keys = arrays.hash64(
            np.repeat((bands + 1) << 32, counts) + arrays.positions_in_runs(counts)
        )
        np.add.at(keys, segment_idx, hashes)
        return keys, segment_idx, counts

    def _band_counts(self, sizes: np.ndarray) -> np.ndarray:
        min_match_sizes = -(-sizes * self.percent // 100)
        return np.where(
            sizes > 0, _size_band(sizes) - _size_band(min_match_sizes) + 1, 0
        )

    def _distance_to_larger(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _distance_to_smaller(
        self, sizes: np.ndarray, band_offset: np.ndarray
    ) -> np.ndarray:
        max_match_sizes = np.minimum(
            sizes, _SIZE_BAND_BOUNDS[_size_band(sizes) - band_offset + 1] - 1
        )
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_SIZE_BAND_BOUNDS, sizes, side="right") - 1


def _distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated values and its distinct count. Sorts ``values`` in place per text."""
    offsets = arrays.sizes_to_offsets(counts)
    for start, stop in pairwise(offsets):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return values[is_first], np.diff(arrays.sizes_to_offsets(is_first)[offsets])
