"""Near-duplicate detection for embeddings, using learned binary codes to generate candidate pairs.

Iterative quantisation (Gong and Lazebnik, 2011) rotates centred vectors so that their sign bits are balanced
and have low quantisation error. As in multi-index hashing (Norouzi, Punjani and Fleet, 2012), the code is split
into substrings that each key a hash table: codes at a small Hamming distance match on at least one substring.
Vectors that collide in a table are then verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    forall,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from scorebook.functions.columns import column, is_finite
from scorebook.llm import arrays, links
from scorebook.llm.batches import Columns, chunk_slices, map_batches
from scorebook.llm.tables import distinct_sample, deduplicate_by_id
from scorebook.storage.scratch import scratch_tables, write_and_read

_BITS_PER_ROTATION = 128
_MAX_CODE_BITS = 8192
_ROTATION_STEPS = 20
_CALIBRATION_PAIRS = 2000
# Key bits beyond the minimum needed to distinguish a group's vectors, to keep random collisions rare.
_EXTRA_KEY_BITS = 7


class Quantiser(NamedTuple):
    """A centre and one projection direction per hash table and key bit. Each bit is the sign of its projection."""

    centre: np.ndarray
    directions: np.ndarray

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in each hash table."""
        n_tables, key_bits, dim = self.directions.shape
        signs = (unit_vectors - self.centre) @ self.directions.reshape(-1, dim).T > 0
        return signs.reshape(len(unit_vectors), n_tables, key_bits) @ (
            1 << np.arange(key_bits)
        )


def cluster_embeddings(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group: str | None = None,
    min_cosine: float = 0.93,
    recall: float = 0.98,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return one row per vector: its integer id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they form a candidate pair, share the same ``group``, and have a double-precision
    cosine similarity of at least ``min_cosine``. ``component_id`` is the smallest id in the connected component,
    and that vector is marked ``kept``. The codes are learned from a hash sample of ``sample_size`` distinct
    vectors, and every vector is indexed. The number of hash tables is chosen to find about ``recall`` of the pairs
    exactly at ``min_cosine``; recall is higher for closer pairs, and exact duplicates are always found.

    A vector is never linked if it is null, empty or zero, if any element is null or non-finite, or if its
    group is null. Vectors of different dimensions are never linked. Rows with a null id are dropped, the
    rest are deduplicated by id, and other columns are ignored. Empty input gives an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    group_key = (column(group) if group else lit(0)).alias("of")
    df = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("payload"),
        group_key,
    )
    df = deduplicate_by_id(df, "id").withColumn("size", array_size("payload"))
    is_valid = (
        forall("payload", is_finite)
        & exists("payload", lambda x: x != 0)
        & col("of").isNotNull()
    )
    fingerprint = when(is_valid, unhex(sha2(to_json(struct("of", "payload")), 256)))
    with scratch_tables(vectors.sparkSession) as materialize:
        members = links.group_exact_duplicates(
            materialize, df.select("id", fingerprint.alias("fingerprint"))
        )
        items = materialize(
            df.filter(is_valid).join(members.filter("id = item"), "id").drop("id")
        )
        max_group_size, max_dim = (
            items.groupBy("of", "size")
            .count()
            .agg(F.max("count"), F.max("size"))
            .first()
        )
        sample = (
            distinct_sample(items.select("payload"), sample_size, seed)
            .orderBy("payload")
            .toArrow()["payload"]
        )
        key_bits = math.ceil(math.log2(max_group_size or 1)) + _EXTRA_KEY_BITS
        quantiser = fit_quantiser(
            _to_unit_vectors(sample.combine_chunks(), max_dim or 1),
            key_bits,
            min_cosine,
            recall,
            seed,
        )

        encoded = materialize(
            _encode(items, quantiser).join(items.select("item", "of", "size"), "item")
        )
        entries = encoded.select("*", posexplode("keys").alias("table", "bits"))
        postings = entries.select(
            "item", xxhash64("of", "size", "table", "bits").alias("key")
        )
        buckets = postings.groupBy("key").agg(
            F.min("item").alias("first"), count("*").alias("n")
        )
        collisions = materialize(
            postings.join(materialize(buckets.filter("n > 1").drop("n")), "key")
        )

        tiles = links.assign_tiles(materialize, collisions, items)
        pairs = links.find_candidate_tile_pairs(
            materialize, collisions, collisions, tiles
        )
        scoped_items = items.withColumn(
            "payload", struct("payload", to_json(struct("of", "size")).alias("scope"))
        )
        matches = links.verify_tile_pairs(
            materialize,
            pairs,
            tiles,
            scoped_items,
            lambda *args: _cosine_matches(*args, min_cosine),
        )
        is_representative = (col("id") == col("component_id")).alias("kept")
        components = links.with_components(members, matches)
        return write_and_read(
            components.select(
                col("id").alias(id_column), "n_links", "component_id", is_representative
            )
        )


def fit_quantiser(
    unit_vectors: np.ndarray,
    key_bits: int,
    min_cosine: float,
    recall: float,
    seed: int = 0,
) -> Quantiser:
    """Learn rotations from a sample of unit vectors, adding hash tables until the calibration pairs reach ``recall``.

    Calibration pairs are synthesised from the sample with a similarity of ``min_cosine``. If ``recall`` is not reached
    at the maximum code length, keys are shortened below ``key_bits``, which only adds candidates to verify.
    """
    rng = np.random.default_rng(seed)
    dim = unit_vectors.shape[1]
    # Pad the sample with random vectors if it is too small to span the space.
    unit_vectors = np.vstack(
        [
            unit_vectors,
            _l2_normalise(
                rng.normal(size=(max(2 * dim + 16 - len(unit_vectors), 0), dim))
            ),
        ]
    )
    # Cap the centre's norm at 0.5, since centring on a tight cluster would scatter it across buckets.
    mean = unit_vectors.mean(axis=0)
    centre = mean / max(1, 2 * np.linalg.norm(mean))
    principal_axes = np.linalg.eigh(
        (unit_vectors - centre).T @ (unit_vectors - centre)
    )[1][:, -_BITS_PER_ROTATION:]
    projected = (unit_vectors - centre) @ principal_axes
    pairs = _make_calibration_pairs(unit_vectors, min_cosine, rng) - centre

    directions = np.zeros((0, dim))
    bit_matches = np.zeros((_CALIBRATION_PAIRS, 0), bool)
    while key_bits:
        n_tables = len(directions) // key_bits
        collisions = (
            bit_matches[:, : n_tables * key_bits]
            .reshape(_CALIBRATION_PAIRS, n_tables, key_bits)
            .all(axis=2)
        )
        recall_reached_at = np.flatnonzero(
            np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= recall
        )
        if len(recall_reached_at):
            return Quantiser(
                centre,
                directions[: (recall_reached_at[0] + 1) * key_bits].reshape(
                    -1, key_bits, dim
                ),
            )
        if len(directions) >= _MAX_CODE_BITS:
            key_bits -= 1
        else:
            new_axes = principal_axes @ _learn_rotation(projected, rng)
            directions = np.vstack([directions, new_axes.T])
            bit_matches = np.hstack([bit_matches, np.equal(*(pairs @ new_axes > 0))])
    return Quantiser(centre, np.zeros((1, 1, dim)))


def _learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation from a random start, alternating between taking signs and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def _make_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate pairs with similarity ``cosine``. Both vectors are perturbed, as sample vectors lie unusually far from the hyperplanes."""

    def perturb(points: np.ndarray) -> np.ndarray:
        targets = rng.choice(unit_vectors, len(points)) + rng.normal(
            scale=1e-3, size=points.shape
        )
        orthogonal = _l2_normalise(
            targets - points * (targets * points).sum(axis=1, keepdims=True)
        )
        return _l2_normalise(cosine * points + math.sqrt(1 - cosine**2) * orthogonal)

    anchors = perturb(rng.choice(unit_vectors, _CALIBRATION_PAIRS))
    return np.stack([anchors, perturb(anchors)])


def _encode(items: DataFrame, quantiser: Quantiser) -> DataFrame:
    n_tables, key_bits, dim = quantiser.directions.shape

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in chunk_slices(np.full(len(batch), n_tables * key_bits + dim)):
            keys = quantiser.keys(_to_unit_vectors(batch["payload"][rows], dim))
            yield batch["item"][rows], pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * n_tables, keys.reshape(-1)
            )

    return map_batches(
        items.select("item", "payload"), encode_batch, "item long, keys array<long>"
    )


def _cosine_matches(
    payloads: pa.Array, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    vectors, scopes = payloads.flatten()
    unit_vectors = _to_unit_vectors(
        vectors, pc.max(pc.list_value_length(vectors)).as_py()
    )
    scopes = scopes.dictionary_encode().indices.to_numpy()
    return (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        scopes[left, None] == scopes[right]
    )


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the L2-normalised vectors as rows of a float64 matrix, zero-padded to ``dim`` columns."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[
        np.repeat(np.arange(len(vectors)), sizes), arrays.positions_in_runs(sizes)
    ] = vectors.flatten().to_numpy()
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    return _l2_normalise(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
