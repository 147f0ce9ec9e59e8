"""Exact similarity comparison within families, the groups produced by candidate generation.

Candidate pairs are never materialized. Each family is partitioned into blocks of bounded weight,
and a task compares two blocks (a tile) as matrices. Most families fit in a single block. In a
large family, the members similar to its centre form a core that is already known to be connected
and is not compared with itself, so a huge group of near-duplicates costs about as much as a scan.
Only non-core members are compared with all other members.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forgelens.llm.arrays import Ragged, label_connected_components
from forgelens.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    group_sorted_batches,
)
from forgelens.operators.relational import lookup_join, salted_lookup_join, union_all
from forgelens.sources.scratch import Scratch

# A set's weight is its size plus a fixed overhead, capping a block at about 1,000 sets and 4 MB.
BLOCK_WEIGHT = 1 << 19
_SET_WEIGHT = 512
_MAX_MATRIX_CELLS = 1 << 21


def in_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate family members into tiles, partitioned and sorted by ``tile``.

    ``members_df`` must have ``family``, ``node``, ``weight`` and ``is_core`` columns. Each pair of
    members in a family is compared in exactly one tile, unless both are in the core. Use
    ``get_tile_block_indices`` to split a tile into the two blocks to compare.
    """
    is_core = col("is_core")
    capped_weight = least("weight", lit(block_weight))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, capped_weight).otherwise(0)) / block_weight)

    block_counts_df = members_df.groupBy("family").agg(
        count_blocks(~is_core).alias("outer"), count_blocks(is_core).alias("inner")
    )
    n_noncore, n_core, own_block, other_block = map(
        col, ("outer", "inner", "own", "other")
    )
    node_hash = xxhash64("node")
    block_id = when(is_core, n_noncore + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_noncore)
    )
    paired_block_ids = sequence(
        lit(0), when(is_core, n_noncore).otherwise(n_noncore + n_core) - 1
    )
    return (
        lookup_join(
            members_df, block_counts_df.where(n_noncore > 0), ["family"], "inner"
        )
        .select("*", block_id.alias("own"), explode(paired_block_ids).alias("other"))
        .select(
            xxhash64(
                "family",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            signum(own_block - other_block).cast("byte").alias("side"),
            *members_df.drop("family", "weight", "is_core").columns,
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def assign_cross_tiles(
    left_df: DataFrame, right_df: DataFrame, rows_per_block: int
) -> DataFrame:
    """Like ``in_tiles``, but tile the cross join of left and right rows within each ``family``."""
    combined_df = union_all(
        [left_df.withColumn("side", lit(-1)), right_df.withColumn("side", lit(1))]
    )
    is_left = col("side") < 0
    own_block = col("own")
    other_block = col("other")
    block_counts_df = combined_df.groupBy("family").agg(
        ceil(count_if(is_left) / rows_per_block).alias("lefts"),
        ceil(count_if(~is_left) / rows_per_block).alias("rights"),
    )

    def choose_by_side(left_value: Column, right_value: Column) -> Column:
        return when(is_left, left_value).otherwise(right_value)

    n_left, n_right = col("lefts"), col("rights")
    block_id = pmod(xxhash64("node"), choose_by_side(n_left, n_right))
    paired_block_ids = sequence(lit(0), choose_by_side(n_right, n_left) - 1)
    tile_id = xxhash64(
        "family",
        choose_by_side(own_block, other_block),
        choose_by_side(other_block, own_block),
    )
    return (
        lookup_join(
            combined_df,
            block_counts_df.where((n_left > 0) & (n_right > 0)),
            ["family"],
            "inner",
        )
        .select("*", block_id.alias("own"), explode(paired_block_ids).alias("other"))
        .select(tile_id.alias("tile"), *combined_df.drop("family").columns)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def get_tile_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a self-comparison."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def meets_jaccard_threshold(intersection_size, total_size, threshold: float):
    """Return whether two sets have a Jaccard similarity of at least ``threshold``.

    ``total_size`` is the sum of the two set sizes. Accepts columns or arrays, and uses integer
    arithmetic so that a pair exactly at the threshold matches.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return (
        intersection_size * (ratio.denominator + ratio.numerator)
        >= total_size * ratio.numerator
    )


def link_similar_sets(
    members_df: DataFrame,
    threshold: float,
    scratch: Scratch,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return edges with the same connected components as all similar pairs within each family.

    ``members_df`` has one row per ``node``, with its ``family`` and ``items``, a non-empty array
    of distinct longs.
    """
    set_size = size("items").cast("long")
    members_df = scratch.save(
        members_df.withColumns({"size": set_size, "weight": set_size + _SET_WEIGHT})
    )
    classified_df = scratch.save(
        _classify_large_family_members(members_df, threshold, block_weight, scratch)
    )
    candidates_df = (
        members_df.join(classified_df, "node", "left")
        .where(~col("is_hopeless").eqNullSafe(True))
        .select(
            "family", "node", "weight", "items", isnotnull("centre").alias("is_core")
        )
    )
    tiles_df = in_tiles(candidates_df, block_weight)
    edges_df = map_batches(
        tiles_df, partial(_link_tiles, threshold), "node long, centre long"
    )
    return scratch.save(
        edges_df.union(
            classified_df.where(isnotnull("centre")).select("node", "centre")
        )
    )


def _classify_large_family_members(
    members_df: DataFrame, threshold: float, block_weight: int, scratch: Scratch
) -> DataFrame:
    """Identify the core members and the prunable members of families larger than one block.

    ``centre`` is the member most similar to the family's set of majority items, and is null for
    nodes that are not similar to that member. ``is_hopeless`` flags nodes with too many unique
    items to match any other member, as happens with pages that only share a template.
    """
    family_stats_df = members_df.groupBy("family").agg(
        count("*").alias("members"),
        F.sum("weight").alias("total"),
        F.min("size").alias("least"),
    )
    family_stats_df = family_stats_df.where(col("total") > block_weight)
    large_families_df = scratch.save(
        lookup_join(members_df, family_stats_df, ["family"], "inner")
    )
    item_frequency = col("holders")
    # One row per node with unique items, plus one null-node row per family for its shared items.
    item_stats_df = scratch.save(
        large_families_df.select(
            "family", "members", "node", explode("items").alias("item")
        )
        .groupBy("family", "members", "item")
        .agg(count("*").alias("holders"), F.min("node").alias("holder"))
        .groupBy("family", when(item_frequency == 1, col("holder")).alias("node"))
        .agg(
            count("*").alias("private"),
            collect_list(when(2 * item_frequency > col("members"), col("item"))).alias(
                "other"
            ),
        )
    )
    unique_counts_df = item_stats_df.where(isnotnull("node")).select("node", "private")
    majority_items_df = item_stats_df.where(isnull("node")).select("family", "other")

    overlap = size(array_intersect("items", "other")).cast("long")
    total_size = col("size") + size("other")
    best_match = max_by(
        struct("node", "items"), struct(try_divide(overlap, total_size), "node")
    )
    centres_df = (
        salted_lookup_join(large_families_df, majority_items_df, ["family"], "node")
        .groupBy("family")
        .agg(best_match["node"].alias("centre"), best_match["items"].alias("other"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    return (
        salted_lookup_join(large_families_df, centres_df, ["family"], "node")
        .withColumn(
            "centre",
            when(
                meets_jaccard_threshold(overlap, total_size, threshold), col("centre")
            ),
        )
        .join(unique_counts_df, "node", "left")
        .withColumn(
            "is_hopeless",
            ~meets_jaccard_threshold(
                max_overlap, col("size") + col("least"), threshold
            ),
        )
        .select("node", "centre", "is_hopeless")
    )


def _link_tiles(threshold: float, batches: Batches) -> Batches:
    return coalesce_batches(
        _link_tile(tile, threshold) for tile in group_sorted_batches(batches, "tile")
    )


def _link_tile(tile: pa.RecordBatch, threshold: float) -> dict[str, np.ndarray]:
    nodes = tile["node"].to_numpy()
    sets = Ragged.from_arrow(tile["items"])
    left, right = get_tile_block_indices(tile)
    total_sizes = sets.lengths[left, None] + sets.lengths[right]
    rows, columns = np.nonzero(
        meets_jaccard_threshold(
            _compute_intersection_sizes(sets, left, right), total_sizes, threshold
        )
    )
    roots = nodes[label_connected_components(len(nodes), left[rows], right[columns])]
    return {"node": nodes[roots != nodes], "centre": roots[roots != nodes]}


def _compute_intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left and right set; self-pairs may be undercounted."""
    sort_order = np.argsort(sets.values)
    _, item_counts = np.unique(sets.values[sort_order], return_counts=True)
    set_ids = sets.owners[sort_order][np.repeat(item_counts > 1, item_counts)]
    offsets = np.concatenate([[0], np.cumsum(item_counts[item_counts > 1])])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        postings = Ragged(
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
        )
        incidence = np.zeros((len(sets), len(postings)), np.float32)
        incidence[postings.values, postings.owners] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
