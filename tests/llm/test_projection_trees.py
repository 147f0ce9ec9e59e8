"""Tests that projection trees reach the target recall without shuffling the full vectors."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from forgelens.llm.projection_trees import (
    SKETCH_BITS,
    build_candidate_cells,
    find_oversized_leaves,
    group_oversized_leaves,
    max_hamming_distance,
)
from tests.comparing import get_executed_plan


def find_close_groups(spark, vectors: np.ndarray):
    points = pa.table({"node": np.arange(len(vectors)), "vector": list(vectors)})
    return build_candidate_cells(
        spark.createDataFrame(points), len(vectors), 0.9, 64, 0.001, seed=0
    )


def collect_cells(cells_df) -> list[set[int]]:
    cells = defaultdict(set)
    for cell, node in cells_df.collect():
        cells[cell].add(node)
    return list(cells.values())


def units(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_pairs_at_threshold_share_one_cell_and_unrelated_vectors_are_excluded(spark):
    base, orthogonal, unrelated = map(
        units, np.random.default_rng(1).normal(size=(3, 2000, 256))
    )
    orthogonal = units(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    neighbors = 0.9 * base + (1 - 0.9**2) ** 0.5 * orthogonal
    cells = collect_cells(
        find_close_groups(spark, np.concatenate([base, neighbors, unrelated]))
    )
    assert all(cell == {min(cell), min(cell) + 2000} for cell in cells)
    assert 1990 <= len(cells) == len(set(map(min, cells)))


def test_dense_cluster_is_split_into_bounded_cells(spark):
    cluster = 1 + 1e-9 * np.random.default_rng(0).normal(size=(1000, 8))
    cells = collect_cells(find_close_groups(spark, cluster))
    assert max(map(len, cells)) <= 128
    assert set().union(*cells) == set(range(1000))


def test_bounded_cells_cover_all_pairs_in_oversized_leaf(spark):
    cluster = 1 + 1e-9 * np.random.default_rng(0).normal(size=(500, 8))
    points_df = spark.createDataFrame(
        pa.table({"node": np.arange(500), "vector": list(cluster)})
    )
    leaves = find_oversized_leaves(points_df, 500, 0.9, 64, 0.001, seed=0)
    shares_cell = np.zeros((500, 500), bool)
    for cell in map(list, collect_cells(group_oversized_leaves(leaves, 0.9, 64))):
        assert len(cell) < 200
        shares_cell[np.ix_(cell, cell)] = True
    assert shares_cell.all()


def test_only_sketches_are_shuffled(spark):
    plan = get_executed_plan(find_close_groups(spark, np.ones((2, 4))))
    shuffle_input = re.search(r"Exchange rangepartitioning.*\n(.*)", plan)[1]
    assert "sketch" in shuffle_input and "vector" not in shuffle_input


def test_max_hamming_distance_bounds_simulated_sketch_distances():
    distances = np.random.default_rng(0).binomial(
        SKETCH_BITS, np.arccos(0.9) / np.pi, 100_000
    )
    assert distances.max() <= max_hamming_distance(0.9) < distances.max() + 10
    assert (max_hamming_distance(1.0), max_hamming_distance(-1.0)) == (0, SKETCH_BITS)
