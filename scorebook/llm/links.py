"""Compute verified links and connected components from an inverted index, without materializing a row per pair.

Exact duplicates are first grouped into one *item*. Items that frequently co-occur in the index are
packed into *tiles* of bounded size, and candidate pairs are generated between tiles. Each task compares
one tile with a bounded batch of others as a single matrix, and returns only counts and a spanning forest.
This spreads a cluster of near duplicates over many tasks and counts all of its links without emitting them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from scorebook.operators.components import connected_components
from scorebook.operators.joins import broadcast_if_small
from scorebook.storage.scratch import CheckpointFn, checkpoint

# Target number of shingles or vector components per tile, which limits a tile to about 512 items.
TILE_WEIGHT = 1 << 17
_MIN_ITEM_WEIGHT = 256

# Takes payloads and two arrays of indices into them, and returns a boolean matrix marking the matching pairs.
Comparator = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def group_exact_duplicates(materialize: CheckpointFn, df: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with ``item``, the smallest ``id`` that shares it, and the group size ``copies``.

    Rows with a null fingerprint are never treated as duplicates.
    """
    df = materialize(df)
    groups = df.groupBy("fingerprint").agg(
        F.min("id").alias("item"), count("fingerprint").alias("copies")
    )
    singleton_defaults = {
        "item": coalesce("item", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    members = df.join(materialize(groups.filter("copies > 1")), "fingerprint", "left")
    return materialize(members.withColumns(singleton_defaults).drop("fingerprint"))


def assign_tiles(
    materialize: CheckpointFn, hits: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Assign each ``item`` in ``hits`` a ``tile``, a struct of the tile's weight and id.

    A hit records that an item is in a posting list whose smallest item is ``first``. Items are grouped by
    their most frequent ``first``. Tiling affects only the cost of verification, never its result.
    """
    hit_counts = hits.groupBy("item", "first").count()
    most_frequent = max_by("first", struct("count", bitwise_not("first")))
    group_key = when(F.max("count") > 1, most_frequent).otherwise(col("item"))
    weights = sizes.select(
        "item", greatest("size", lit(_MIN_ITEM_WEIGHT)).alias("weight")
    )
    item_groups = materialize(
        hit_counts.groupBy("item").agg(group_key.alias("leader")).join(weights, "item")
    )
    packed = _assign_packs(item_groups, group="leader", member="item")
    weight = F.sum("weight").over(Window.partitionBy("pack"))
    return materialize(
        packed.select(
            "item",
            struct(weight.alias("weight"), col("pack").alias("id")).alias("tile"),
        )
    )


def find_candidate_tile_pairs(
    materialize: CheckpointFn, probes: DataFrame, postings: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the tile pairs in which one item probes a ``key`` that another item is indexed under.

    The tile with the larger weight is the ``anchor`` and the other is the ``partner``; ``weight`` is the partner's.
    """

    def aggregate_by_tile(entries: DataFrame) -> DataFrame:
        item_bounds = [F.min("item").alias("low"), F.max("item").alias("high")]
        return materialize(
            entries.join(tiles, "item").groupBy("key", "tile").agg(*item_bounds)
        )

    tile_postings = aggregate_by_tile(postings)
    tile_probes = tile_postings if probes is postings else aggregate_by_tile(probes)
    matched = (
        tile_probes.alias("a")
        .join(tile_postings.alias("b"), "key")
        .filter("a.low != b.high OR a.high != b.low")
    )
    anchor = greatest("a.tile", "b.tile")
    partner = least("a.tile", "b.tile")
    pairs = matched.select(
        anchor["id"].alias("anchor"),
        partner["id"].alias("partner"),
        partner["weight"].alias("weight"),
    )
    return materialize(pairs.distinct())


def verify_tile_pairs(
    materialize: CheckpointFn,
    pairs: DataFrame,
    tiles: DataFrame,
    items: DataFrame,
    compare: Comparator,
) -> DataFrame:
    """Compare the ``payload`` of the items in each pair of tiles.

    Returns one row per linked ``item`` and batch. ``n_links`` counts the item's matches in that batch, each
    weighted by its ``copies``, and ``root`` is the smallest item in its connected component within the batch.
    """
    batched = _assign_packs(pairs, group="anchor", member="partner")
    tile = explode(array("anchor", "partner")).alias("tile")
    roles = (
        batched.select("pack", "anchor", "partner", tile)
        .groupBy("pack", "tile")
        .agg(
            bool_or(col("tile") == col("anchor")).alias("is_anchor"),
            bool_or(col("tile") == col("partner")).alias("is_partner"),
        )
    )
    roles = materialize(roles)
    candidates = tiles.select("item", col("tile.id").alias("tile")).join(
        roles, "tile", "left_semi"
    )
    content = collect_list(struct("item", "copies", "payload")).alias("content")
    tile_contents = items.join(candidates, "item").groupBy("tile").agg(content)
    return materialize(
        roles.join(tile_contents, "tile")
        .groupBy("pack")
        .applyInArrow(
            lambda batch: _verify_batch(batch, compare),
            "item long, n_links long, root long",
        )
    )


def with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members``.

    ``members`` is the output of ``group_exact_duplicates``, and ``links`` is the output of ``verify_tile_pairs``.
    """
    totals = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links, [], "item", "root").select(
        col("vertex").alias("item"), "component"
    )
    cluster_columns = {
        "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
        "component_id": coalesce("component", "item"),
    }
    # The checkpoint makes both join inputs plain shuffles, so Spark's skew join can split a large duplicate group.
    return members.join(
        checkpoint(totals.join(components, "item")), "item", "left"
    ).withColumns(cluster_columns)


def _assign_packs(df: DataFrame, group: str, member: str) -> DataFrame:
    """Add ``pack``, a salted key that hashes each group's members into buckets of about one tile's ``weight``."""
    oversized = (
        df.groupBy(group)
        .agg(ceil(F.sum("weight") / TILE_WEIGHT).alias("packs"))
        .filter("packs > 1")
    )
    salt = pmod(xxhash64(member), coalesce("packs", lit(1)))
    salted_key = concat_ws("/", col(group), salt)
    return df.join(broadcast_if_small(oversized), group, "left").withColumn(
        "pack", salted_key
    )


def _verify_batch(batch: pa.Table, compare: Comparator) -> pa.Table:
    tile_contents = batch["content"].combine_chunks()
    tile_idx = pc.list_parent_indices(tile_contents).to_numpy()
    items, duplicate_counts, payloads = tile_contents.flatten().flatten()
    items = items.to_numpy()
    duplicate_counts = duplicate_counts.to_numpy()
    anchors, partners = (
        np.flatnonzero(batch[role].to_numpy()[tile_idx])
        for role in ("is_anchor", "is_partner")
    )

    matches = np.nonzero(compare(payloads, anchors, partners))
    left = anchors[matches[0]]
    right = partners[matches[1]]
    dedup_mask = (tile_idx[left] != tile_idx[right]) | (left < right)
    src = np.concatenate([left[dedup_mask], right[dedup_mask]])
    dst = np.concatenate([right[dedup_mask], left[dedup_mask]])

    n_links = np.bincount(src, duplicate_counts[dst], len(items)).astype(np.int64)
    roots = items.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"item": items, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
