"""Test NN-Descent near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forgelens.llm import nn_descent
from forgelens.llm.families import in_tiles
from forgelens.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.comparing import assert_rows_equal
from tests.llm.corpus import brute_force_components


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns({name: lit("extra") for name in ("vector", "node", "digest")})


def generate_clusters(*cluster_specs: tuple[int, float]) -> np.ndarray:
    """Generate a Gaussian cluster around a random centre for each (size, standard deviation)."""
    rng = np.random.default_rng(5)
    clusters = [
        rng.normal(size=32) + std * rng.normal(size=(n, 32)) for n, std in cluster_specs
    ]
    return rng.permutation(np.concatenate(clusters))


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, label, vec_id == label)
        for vec_id, label in labels.items()
    ]


def test_handles_pairs_clusters_duplicates_and_invalid_vectors(spark):
    vectors = generate_clusters(
        (200, 0.2), (150, 0.33), (30, 0.1), *[(2, 0.33)] * 60, *[(1, 0)] * 200
    )
    vectors = np.concatenate(
        [vectors, vectors[:40], vectors[[0] * 100], 3 * vectors[:5]]
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    invalid_rows = list(enumerate(invalid_vectors, start=-50))
    # Cosine similarity of exactly 0.9, and magnitudes whose squares overflow or underflow a double.
    pairs = [
        (-4, [3.0, 1.0, 0.0]),
        (-3, [3.0, 0.0, 1.0]),
        (-2, [1e300, 0.0]),
        (-1, [1e-300, 0.0]),
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *invalid_rows,
        *pairs,
        pairs[0],
        (None, [1.0, 0.0]),
    ]

    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    expected = brute_force_duplicates(vectors) + [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows
    ]
    expected += [
        (-4, 1, -4, True),
        (-3, 1, -4, False),
        (-2, 1, -2, True),
        (-1, 1, -2, False),
    ]
    assert_rows_equal(result_df, [(*row, 1.0) for row in expected])


def test_counts_dense_cluster_edges_without_pairwise_comparison(spark, monkeypatch):
    # Every pair has cosine similarity 0.96, so its angle exceeds half the threshold angle.
    vectors = (
        np.column_stack([np.full(80, 24**0.5), np.eye(80)]) * np.arange(1, 81)[:, None]
    )
    row_counts = []

    def spy_in_tiles(members_df, block_weight):
        tiles_df = in_tiles(members_df, block_weight)
        row_counts.append((members_df.count(), tiles_df.count()))
        return tiles_df

    monkeypatch.setattr(nn_descent, "in_tiles", spy_in_tiles)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert_rows_equal(result_df.drop("audited_recall"), brute_force_duplicates(vectors))
    assert row_counts == [(80, 0)]


def test_finds_all_edges_at_boundary_of_large_cluster(spark):
    rng, basis = np.random.default_rng(3), np.eye(64)

    def sample_at_cosine(centre: np.ndarray, cosine: float, size: int) -> np.ndarray:
        orthogonal = rng.normal(size=(size, 64))
        orthogonal -= np.outer(orthogonal @ centre, centre)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * centre + (1 - cosine**2) ** 0.5 * orthogonal

    cluster = sample_at_cosine(basis[0], 0.995, 2000)
    boundary = sample_at_cosine(basis[0], 0.888, 60)
    edge_counts = (boundary @ cluster.T >= 0.9).sum(axis=1)
    assert edge_counts.max() < 48 and (edge_counts == 1).sum() >= 4
    boundary_clusters = [
        sample_at_cosine(vector, 1 - 1e-10, 150)
        for vector in boundary[edge_counts == 1][:4]
    ]
    vectors = rng.permutation(
        np.concatenate(
            [cluster, boundary, *boundary_clusters, boundary[:9], cluster[:200]]
        )
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, 0.9, NNDescentConfig(leaf_size=64)
    )
    assert_rows_equal(result_df.drop("audited_recall"), brute_force_duplicates(vectors))


def test_finds_cross_leaf_edges_and_reports_recall(spark):
    vectors = generate_clusters(*[(30, 0.25)] * 10, *[(2, 0.3)] * 40)
    # With three trees of depth 8, fewer than two thirds of the similar pairs share a leaf.
    config = NNDescentConfig(leaf_size=2, miss_rate=0.4, max_forests=1, min_recall=1.0)
    with pytest.warns(UserWarning, match="audited recall"):
        result_df = find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())), 0.9, config
        )
    rows = result_df.orderBy("vec_id").collect()
    edge_counts = [
        (row.n_links, expected[1])
        for row, expected in zip(rows, brute_force_duplicates(vectors))
        if expected[1]
    ]
    assert all(actual <= expected for actual, expected in edge_counts)
    assert (
        np.mean([actual / expected for actual, expected in edge_counts if expected > 1])
        > 0.97
    )
    assert rows[0].audited_recall == pytest.approx(
        np.mean([a / b for a, b in edge_counts])
    )


def test_builds_more_trees_when_audited_recall_is_too_low(spark):
    vectors = generate_clusters(*[(2, 0.25)] * 100)
    small_forest_config = NNDescentConfig(leaf_size=2, miss_rate=0.4, min_recall=0.93)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 0.9, small_forest_config
    )
    total_degree = result_df.agg(F.sum("n_links")).first()[0]
    assert total_degree >= 0.93 * sum(row[1] for row in brute_force_duplicates(vectors))
