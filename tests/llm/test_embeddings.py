"""Test embedding clustering against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from scorebook.llm import links
from scorebook.llm.embeddings import cluster_embeddings, fit_quantiser
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, values

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_pairs_just_above_threshold_and_none_below(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE_WEIGHT", 40_000)
    rng = np.random.default_rng(0)
    above, below = (l2_normalize(rng.normal(size=(400, 64))) for _ in range(2))
    dense_cluster = make_vectors_at_cosine(
        l2_normalize(rng.normal(size=(1, 64))).repeat(700, axis=0), 0.995, rng
    )
    pairs = [
        above,
        make_vectors_at_cosine(above, 0.9301, rng),
        below,
        make_vectors_at_cosine(below, 0.9299, rng),
    ]
    vectors = np.vstack([*pairs, dense_cluster, dense_cluster])
    rows = [
        (vec_id, (vector * (1 + vec_id % 2)).tolist(), 0)
        for vec_id, vector in enumerate(vectors)
    ]
    clusters_df = cluster_embeddings(create_df(spark, rows, COLUMNS), group="label")
    _, n_links, component_ids, kept = map(np.array, zip(*values(clusters_df)))

    expected_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (n_links <= expected_links).all() and n_links[:800].mean() >= 0.95
    assert (n_links[800:] == expected_links[800:]).all() and set(
        component_ids[1600:]
    ) == {1600}
    assert (
        component_ids[400:800]
        == np.where(n_links[400:800], np.arange(400), np.arange(400, 800))
    ).all()
    assert (kept == (component_ids == np.arange(len(vectors)))).all()


def test_handles_edge_case_vectors_labels_and_transitive_links(
    spark, without_broadcasts
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (step, [np.cos(0.1 * step**2) * 1e300, np.sin(0.1 * step**2) * 1e300], 1)
        for step in (0, 1, 2)
    ]
    rows += [
        (3, [1.0, 0.0], 2),
        (3, [1.0, 0.0], 2),
        (4, [1e-300, 0.0], 2),
        (None, [1.0, 0.0], 2),
    ]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None), (7, [1.0, 0.0, 0.0], 2)]
    actual = values(
        cluster_embeddings(
            with_conflicting_columns(create_df(spark, rows, COLUMNS), "id", "kept"),
            group="label",
        )
    )
    assert actual[:5] == [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 1, 0, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert actual[5:] == [
        (vec_id, 0, vec_id, True) for vec_id in (5, 6, 7, *range(100, 112))
    ]


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_embeddings(create_df(spark, [], COLUMNS))
    assert (
        clusters_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and clusters_df.isEmpty()
    )


@pytest.mark.parametrize("size, offset", [(8, 0.0), (64, 0.5), (300, 0.5)])
def test_quantiser_codes_are_balanced_with_high_recall_on_held_out_pairs(size, offset):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(
        l2_normalize(rng.normal(size=(3000, size)) * np.linspace(0.3, 1, size))
        + offset / np.sqrt(size)
    )
    quantiser = fit_quantiser(vectors[:2000], 14, 0.93, 0.98)
    held_out = vectors[2000:]
    keys = quantiser.keys(held_out)
    assert (keys == quantiser.keys(make_vectors_at_cosine(held_out, 0.93, rng))).any(
        axis=1
    ).mean() > 0.93
    assert (
        np.abs((keys[:, :, None] >> np.arange(14) & 1).mean(axis=0) - 0.5).max() < 0.1
    )
