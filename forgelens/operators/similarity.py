"""A Jaccard similarity self-join that prunes candidate pairs before scoring them.

Candidates come from prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). They are then scored with theta sketches, so no set is ever
collected into a single row. Sets small enough to reach the threshold with one shared member are
all paired with each other, since those pairs belong in the result; a higher threshold limits this
to smaller sets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from forgelens.operators.relational import lookup_join
from forgelens.sources.scratch import materialize

# Sketches retain 2^12 entries: exact up to that size, with a standard error under 0.01 above it.
SKETCH_PRECISION = 12

# Sets that share a member are salted into slices of about this size for the self-join.
SLICE_SIZE = 1000

_TOLERANCE = 1e-9


def find_similar_sets(
    df: DataFrame,
    name: str,
    member_column: str,
    threshold: float,
    complete_from: float | None = None,
) -> DataFrame:
    """Return the set pairs (``first`` < ``second``) with ``similarity`` of at least ``threshold``.

    Every pair with a similarity of at least ``complete_from`` (default: ``threshold``) is
    guaranteed to be a candidate. Each input row holds a set identifier in the ``name`` column and
    one of its members in ``member_column``. Duplicate rows are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not {threshold}"
        )
    candidate_threshold = max(threshold, complete_from or 0)
    members = materialize(
        df.select(name, member_column).toDF("name", "member").distinct()
    )
    sketches = members.groupBy("name").agg(theta_sketch_agg("member", SKETCH_PRECISION))
    pairs = _generate_candidate_pairs(
        materialize(_build_prefixes(members, candidate_threshold)), candidate_threshold
    )
    for side in ("first", "second"):
        pairs = lookup_join(pairs, sketches.toDF(side, f"{side}_sketch"), [side])
    intersection_size = theta_sketch_estimate(
        theta_intersection("first_sketch", "second_sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("first_sketch", "second_sketch", SKETCH_PRECISION)
    )
    scored_pairs = pairs.select(
        "first", "second", least(intersection_size / union_size, lit(1.0))
    )
    return scored_pairs.toDF("first", "second", "similarity").where(
        col("similarity") >= threshold
    )


def _build_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: the members that could be the rarest shared with a similar set.

    ``remaining`` counts the set's members that are at least as frequent, an upper bound on the
    overlap of such a pair. A very frequent member sorts last in every set, so it is pruned from
    all but the smallest sets. Members with equal frequency are grouped into one tier, which keeps
    the window partition small even for a very large set.
    """
    member_counts = members.groupBy("member").agg(count("*").alias("popularity"))
    members_with_counts = lookup_join(members, member_counts, ["member"])
    frequency_window = Window.partitionBy("name").orderBy(desc("popularity"))
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_tiers = (
        members_with_counts.groupBy("name", "popularity")
        .count()
        .select(
            "name",
            "popularity",
            F.sum("count").over(frequency_window).alias("remaining"),
            F.sum("count").over(set_window).alias("size"),
        )
        .where(col("remaining") >= col("size") * threshold - _TOLERANCE)
    )
    return lookup_join(
        members_with_counts.where(col("popularity") > 1),
        prefix_tiers,
        ["name", "popularity"],
        "inner",
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that share a prefix member and pass the positional filter.

    The overlap must cover a larger fraction of the smaller set, so that side uses a shorter
    prefix. Sets with only a very frequent member in that prefix are all similar to each other.
    """
    num_slices = ceil(col("popularity") / SLICE_SIZE)
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    smaller_sets = (
        prefixes.where(col("remaining") >= col("size") * min_overlap_ratio - _TOLERANCE)
        .withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
        .alias("a")
    )
    larger_sets = prefixes.withColumn(
        "slice", pmod(xxhash64("name"), num_slices)
    ).alias("b")
    max_overlap = least("a.remaining", "b.remaining")
    max_similarity = max_overlap / (col("a.size") + col("b.size") - max_overlap)
    return (
        smaller_sets.join(larger_sets, ["member", "slice"])
        .where(struct("a.size", "a.name") < struct("b.size", "b.name"))
        .where(max_similarity >= threshold - _TOLERANCE)
        .select(least("a.name", "b.name"), greatest("a.name", "b.name"))
        .toDF("first", "second")
        .distinct()
    )
