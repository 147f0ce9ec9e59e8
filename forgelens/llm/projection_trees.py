"""Candidate groups of similar vectors, built from the leaves of random projection trees.

A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002). The signs of
a few projections select a vector's leaf in each tree, and 256 other projections form its sketch.
Sketches are shuffled instead of vectors, so each tree costs about 50 bytes per vector regardless
of dimension.
"""

from functools import partial
from itertools import accumulate
from math import acos, ceil, comb, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, lit, shiftright, xxhash64

from forgelens.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_ragged_bytes,
    mix64,
    label_connected_components,
)
from forgelens.llm.families import in_tiles
from forgelens.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    map_columns,
    group_sorted_batches,
)
from forgelens.llm.vectors import group_by_dimension, to_scaled_matrix
from forgelens.operators.relational import lookup_join

SKETCH_BITS = 256
SKETCH_MISS_RATE = 1e-6

# A path is the tree index followed by this many projection sign bits.
_PATH_BITS = 48
# Leaves with up to this many vectors are too cheap to be worth splitting.
_MIN_SPLIT_ROWS = 96


def build_candidate_cells(
    points_df: DataFrame,
    size: int,
    threshold: float,
    leaf_size: int,
    miss_rate: float,
    seed: int,
) -> DataFrame:
    """Return distinct (``cell``, ``node``) rows for ``size`` nodes with a non-zero ``vector``.

    Two vectors with cosine similarity ``threshold`` share no cell with a probability of about
    ``miss_rate``; more similar pairs are missed less often. A vector with no similar vector in any
    of its leaves gets no cell. Sorting by the full path spreads a leaf of more than twice
    ``leaf_size`` vectors across tasks and splits it along deeper hyperplanes. Use
    ``find_oversized_leaves`` and ``group_oversized_leaves`` to recover pairs lost to those splits.
    """
    sort_keys = "path", xxhash64("path", "node")
    leaves_df = (
        _assign_leaves(points_df, size, threshold, leaf_size, miss_rate, seed)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("node", "sketch", "leaf")
    )
    group_fn = partial(
        _group_leaves, max_hamming_distance(threshold), _max_leaf_rows(leaf_size)
    )
    return map_batches(leaves_df, group_fn, "cell long, node long").distinct()


def find_oversized_leaves(
    points_df: DataFrame,
    size: int,
    threshold: float,
    leaf_size: int,
    miss_rate: float,
    seed: int,
) -> DataFrame:
    """Return ``leaf``, ``node`` and ``sketch`` for leaves too large for ``build_candidate_cells``."""
    leaves_df = _assign_leaves(
        points_df, size, threshold, leaf_size, miss_rate, seed
    ).drop("path")
    oversized_df = (
        leaves_df.groupBy("leaf")
        .count()
        .where(col("count") > _max_leaf_rows(leaf_size))
    )
    return lookup_join(leaves_df, oversized_df.select("leaf"), ["leaf"], "inner")


def group_oversized_leaves(
    leaves_df: DataFrame, threshold: float, leaf_size: int
) -> DataFrame:
    """Build candidate cells from the output of ``find_oversized_leaves``.

    All pairs within a leaf are compared, two blocks at a time. The output schema matches
    ``build_candidate_cells``.
    """
    members_df = leaves_df.withColumns({"weight": lit(1), "is_core": lit(False)})
    tiles_df = in_tiles(
        members_df.withColumnRenamed("leaf", "family"), _max_leaf_rows(leaf_size) // 2
    )
    tiles_df = tiles_df.withColumnRenamed("tile", "leaf")
    group_fn = partial(_group_leaves, max_hamming_distance(threshold), None)
    return map_batches(tiles_df, group_fn, "cell long, node long").distinct()


def max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance cutoff for sketches.

    A pair at ``threshold`` exceeds it with a probability of at most ``SKETCH_MISS_RATE``.
    """
    p_differ = acos(threshold) / pi
    num_bits = SKETCH_BITS
    pmf = (
        comb(num_bits, n) * p_differ**n * (1 - p_differ) ** (num_bits - n)
        for n in range(num_bits)
    )
    return sum(cdf < 1 - SKETCH_MISS_RATE for cdf in accumulate(pmf))


def _max_leaf_rows(leaf_size: int) -> int:
    return max(2 * leaf_size, _MIN_SPLIT_ROWS)


def _assign_leaves(
    points_df: DataFrame,
    size: int,
    threshold: float,
    leaf_size: int,
    miss_rate: float,
    seed: int,
) -> DataFrame:
    """Return one row per ``node`` and tree, with its ``sketch``, ``path`` and ``leaf``."""
    depth = max(ceil(log2(max(size, 1) / leaf_size)), 2)
    p_same_leaf = min((1 - acos(threshold) / pi) ** depth, 0.9)
    trees = ceil(log(miss_rate) / log(1 - p_same_leaf))
    projection_type = "struct<sketch: binary, paths: array<long>>"
    projections = map_columns(
        partial(_project_vectors, trees, seed), projection_type, "vector"
    )
    return (
        points_df.select("node", projections.alias("sides"))
        .select("node", "sides.sketch", explode_outer("sides.paths").alias("path"))
        .withColumn("leaf", shiftright("path", _PATH_BITS - depth))
    )


def _project_vectors(trees: int, seed: int, vectors: pa.Array) -> pa.Array:
    """Compute each vector's sketch and its path in each tree."""
    sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
    paths = np.empty((len(vectors), trees), np.int64)
    for dim, indices in group_by_dimension(vectors).items():
        rng = np.random.default_rng([seed, dim])
        matrix = to_scaled_matrix(vectors.take(indices))
        sketches[indices] = np.packbits(
            matrix @ rng.standard_normal((dim, SKETCH_BITS)) > 0, 1
        )
        for tree in range(trees):
            sign_bits = matrix @ rng.standard_normal((dim, _PATH_BITS)) > 0
            paths[indices, tree] = (tree << _PATH_BITS) + sign_bits @ (
                1 << np.arange(_PATH_BITS)
            )
    offsets = np.arange(len(vectors) + 1)
    return pa.StructArray.from_arrays(
        [
            Ragged(sketches.ravel(), offsets * sketches.shape[1]).to_binary(),
            Ragged(paths.ravel(), offsets * trees)
            .to_arrow()
            .cast(pa.list_(pa.int64())),
        ],
        ["sketch", "paths"],
    )


def _group_leaves(tolerance: int, max_rows: int | None, batches: Batches) -> Batches:
    return coalesce_batches(
        _group_leaf(leaf, tolerance)
        for leaf in group_sorted_batches(batches, "leaf", max_rows)
    )


def _group_leaf(leaf: pa.RecordBatch, tolerance: int) -> dict[str, np.ndarray]:
    """Group nodes with similar sketches into cells, dropping singletons.

    A cell's id is a hash of its members, so identical cells can be deduplicated.
    """
    nodes = leaf["node"].to_numpy()
    bits = np.unpackbits(to_ragged_bytes(leaf["sketch"]).values).reshape(
        len(nodes), SKETCH_BITS
    )
    signs = 2 * bits.astype(np.float32) - 1
    similar_pairs = np.flatnonzero(signs @ signs.T >= SKETCH_BITS - 2 * tolerance)
    roots = label_connected_components(
        len(nodes), *np.divmod(similar_pairs, len(nodes))
    )
    cell_ids = np.zeros(len(nodes), np.uint64)
    np.add.at(cell_ids, roots, mix64(nodes.view(np.uint64) + GOLDEN_GAMMA))
    has_neighbors = np.bincount(roots)[roots] > 1
    return {
        "cell": cell_ids[roots[has_neighbors]].view(np.int64),
        "node": nodes[has_neighbors],
    }
