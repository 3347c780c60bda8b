"""Exact next-byte counts for each context, and the per-bit log-odds derived from them.

An *event* is a 64-bit integer: a 56-bit context hash followed by the next byte. Its *odds* pack the log-odds of
that byte's eight bits, one byte each. Counts are range-partitioned by event into sorted *shards*, whose number
grows with the corpus. Frequent events are also broadcast; all others are looked up in their shard.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length, sort_array, struct

from scorebook.llm import arrays
from scorebook.llm.batches import (
    CHUNK_BYTES,
    Columns,
    chunk_slices,
    limit_arrow_batch_size,
    map_batches,
)
from scorebook.storage.scratch import scratch_tables, write_and_read

# Quantisation step for storing log-odds as int8.
LOG_ODDS_UNIT = 1 / 12
# Additive smoothing for both bit values. Kept small because a context that has been deterministic usually stays so.
_PRIOR_COUNT = 0.05
_TEXT_BYTES_PER_SHARD = 8 << 20
# A task flushes its partial counts once its buffer exceeds this many events.
_MAX_BUFFERED_EVENTS = 1 << 21

# Maps an array of texts to batches of (events, counts). An event may appear more than once.
EventExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


class ContextCounts(NamedTuple):
    """All event counts in ``shards``, plus the broadcast hash table ``frequent`` with one (event, odds) pair per slot."""

    shards: DataFrame
    shard_count: int
    frequent: Broadcast


def count_events(
    texts: DataFrame, extract_events: EventExtractor, slots: int
) -> ContextCounts:
    """Count the events in the ``text`` column. ``slots`` must be a power of two and affects only performance."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TEXT_BYTES_PER_SHARD
    )

    def flush_buffer(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        events, counts = _merge_counts(buffer)
        for shard, span in _shard_slices(events, shard_count):
            downcast_counts = counts[span].astype(
                np.min_scalar_type(counts[span].max())
            )
            yield _serialize_shard(shard, events=events[span], counts=downcast_counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for rows in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
                for event_counts in extract_events(batch["text"][rows]):
                    buffer.append(event_counts)
                    if sum(len(counts) for _, counts in buffer) > _MAX_BUFFERED_EVENTS:
                        yield from flush_buffer(buffer)
                        buffer = []
        if buffer:
            yield from flush_buffer(buffer)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            events, counts = _merge_counts(map(_deserialize_shard, rows))
            odds = _log_odds(events, arrays.sizes_to_offsets(counts), events)
            yield _serialize_shard(shard, events=events, counts=counts, odds=odds)

    def select_most_frequent(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in _iter_rows([batch]):
            events, counts = _deserialize_shard(row)
            order = np.argsort(-counts, kind="stable")
            top_per_slot = order[
                np.unique(_slot_indices(events[order], slots), return_index=True)[1]
            ]
            yield [
                [
                    np.stack(
                        [
                            events[top_per_slot],
                            np.frombuffer(row["odds"], np.uint64)[top_per_slot],
                        ],
                        axis=1,
                    ).tobytes()
                ]
            ]

    schema = "shard long, events binary, counts binary"
    with scratch_tables(spark):
        partials = (
            limit_arrow_batch_size(texts)
            .mapInArrow(count_partition, schema)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        shards = write_and_read(
            partials.mapInArrow(build_shards, f"{schema}, odds binary")
        )
    frequent = np.zeros((slots, 2), np.uint64)
    for row in map_batches(shards, select_most_frequent, "entries binary").collect():
        entries = np.frombuffer(row.entries, np.uint64).reshape(-1, 2)
        frequent[_slot_indices(entries[:, 0], slots)] = entries
    return ContextCounts(shards, shard_count, spark.sparkContext.broadcast(frequent))


def lookup_frequent_odds(
    events: np.ndarray, frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the odds in each event's slot and a mask of *rare* events, whose slot holds a different event."""
    entries = frequent.take(_slot_indices(events, len(frequent)), axis=0, mode="clip")
    return entries[..., 1], entries[..., 0] != events


def lookup_rare_odds(
    chunks: DataFrame,
    extract_events: Callable[[bytes], Iterable[np.ndarray]],
    model: ContextCounts,
) -> DataFrame:
    """Return the ``odds`` of the distinct rare events, sorted by event, for each ``chunk`` whose ``packed`` texts have any."""
    shards, shard_count, frequent = model

    def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in _iter_rows([batch]):
            misses = [
                events[lookup_frequent_odds(events, frequent.value)[1]]
                for events in extract_events(row["packed"])
            ]
            rare, _ = np.unique(np.concatenate(misses), return_counts=True)
            if request_rows := [
                (shard, row["chunk"], rare[span].tobytes())
                for shard, span in _shard_slices(rare, shard_count)
            ]:
                yield list(map(list, zip(*request_rows)))

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            buffer, buffered_bytes = [], 0
            for chunk, shard, odds in _lookup_shard_odds(rows):
                buffer.append({"chunk": chunk, "shard": shard, "odds": odds})
                buffered_bytes += len(odds)
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    requests = map_batches(
        chunks.select("chunk", "packed"),
        build_requests,
        "shard long, chunk long, events binary",
    )
    # A shard's data row has a null chunk, so it sorts before the lookup requests for that shard.
    colocated = requests.unionByName(shards, allowMissingColumns=True).repartition(
        "shard"
    )
    responses = colocated.sortWithinPartitions("shard", "chunk").mapInArrow(
        resolve_requests, "chunk long, shard long, odds binary"
    )
    sorted_odds = sort_array(collect_list(struct("shard", "odds")))["odds"].alias(
        "odds"
    )
    return responses.repartition("chunk").groupBy("chunk").agg(sorted_odds)


def _lookup_shard_odds(rows: Iterable[dict]) -> Iterator[tuple[int, int, bytes]]:
    """Yield (chunk, shard, odds) for each lookup request to one shard. An empty shard returns zero log-odds."""
    events = ()
    for row in rows:
        if row["chunk"] is None:
            events, counts = _deserialize_shard(row)
            cum_counts = arrays.sizes_to_offsets(counts)
            stored_odds = np.frombuffer(row["odds"], np.uint64)
            continue
        requested = np.frombuffer(row["events"], np.uint64)
        odds = np.zeros_like(requested)
        if len(events):
            indices = np.minimum(events.searchsorted(requested), len(events) - 1)
            odds = stored_odds[indices]
            is_unseen = events[indices] != requested
            odds[is_unseen] = _log_odds(events, cum_counts, requested[is_unseen])
        yield row["chunk"], row["shard"], odds.tobytes()


def _log_odds(
    events: np.ndarray, cum_counts: np.ndarray, requested: np.ndarray
) -> np.ndarray:
    """Compute the odds of ``requested`` from sorted events and their cumulative counts. Each bit bisects a context's range."""
    odds = np.empty((len(requested), 8), np.int8)
    low = cum_counts[events.searchsorted(requested >> 8 << 8)]
    high = cum_counts[events.searchsorted(requested | 255, "right")]
    for bit, shift in enumerate(reversed(range(8))):
        middle = cum_counts[events.searchsorted((requested >> shift | 1) << shift)]
        is_one = requested >> shift & 1 == 1
        log_odds_one = np.rint(
            np.log((high - middle + _PRIOR_COUNT) / (middle - low + _PRIOR_COUNT))
            / LOG_ODDS_UNIT
        )
        odds[:, bit] = np.where(is_one, log_odds_one, -log_odds_one).clip(-127, 127)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return odds.view(np.uint64).reshape(-1)


def _merge_counts(
    partials: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    events, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(events, kind="stable")
    events = events[order]
    run_starts = np.flatnonzero(np.append(True, events[1:] != events[:-1]))
    return events[run_starts], np.add.reduceat(counts[order], run_starts)


def _shard_slices(events: np.ndarray, shard_count: int) -> list[tuple[int, slice]]:
    """Range-partition sorted events and return (shard, slice) for each non-empty shard."""
    shards = ((events >> 32) * shard_count >> 32).view(np.int64)
    bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    return [
        (int(shards[start]), slice(start, stop)) for start, stop in pairwise(bounds)
    ]


def _slot_indices(events: np.ndarray, slots: int) -> np.ndarray:
    """Return each event's hash table slot. Slots follow shard order, so each shard fills its range independently."""
    indices = events >> (65 - slots.bit_length())
    indices ^= events & min(255, slots - 1)
    return indices.view(np.int64)


def _serialize_shard(shard: int, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard],
            **{name: [values.tobytes()] for name, values in columns.items()},
        }
    )


def _deserialize_shard(row: dict) -> tuple[np.ndarray, np.ndarray]:
    events = np.frombuffer(row["events"], np.uint64)
    return events, np.frombuffer(
        row["counts"], f"u{len(row['counts']) // len(events)}"
    ).astype(np.int64)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
