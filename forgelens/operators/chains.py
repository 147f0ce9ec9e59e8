"""Traverse parent chains using pointer jumping, where each join doubles the distance covered.

Both operators expect ``nodes`` from ``assign_node_ids``: one row per ``node``, with a ``parent``
that may be null or reference a missing node. Additional columns are passed through to the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    when,
)

from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.scratch import Scratch, materialize


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Materialize nodes with a unique numeric ``id``, so iterations avoid shuffling long names."""
    return materialize(nodes.withColumn("id", monotonically_increasing_id()))


def _join_node_id(
    df: DataFrame, node_column: str, nodes: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Add the ID of the node referenced by ``node_column`` as ``id_column``."""
    return lookup_join(
        df, nodes.select("node", "id").toDF(node_column, id_column), [node_column], how
    )


def find_chain_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its chain's ``root``, its ``depth`` and ``is_complete``.

    A chain is complete if its root has a null parent. A chain that leads into a cycle is
    incomplete and has a null root and depth.
    """
    is_root = isnull("parent_id")
    is_resolved = isnotnull("is_complete")
    # Roots point to themselves. For other nodes, ``is_complete`` is null until a root is reached.
    pointers = _join_node_id(nodes, "parent", nodes, "parent_id", "left").select(
        "id",
        coalesce("parent_id", "id").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("long").alias("depth"),
        when(is_root, isnull("parent")).alias("is_complete"),
    )
    root_ids = _run_pointer_jumping(pointers).select(
        "id",
        when(is_resolved, col("ancestor")).alias("root_id"),
        when(is_resolved, col("depth")).alias("depth"),
        (is_resolved & col("is_complete")).alias("is_complete"),
    )
    roots = lookup_join(
        root_ids, nodes.select("id", "node").toDF("root_id", "root"), ["root_id"]
    )
    return nodes.join(roots.select("id", "root", "depth", "is_complete"), "id").drop(
        "id", "parent"
    )


def _run_pointer_jumping(pointers: DataFrame) -> DataFrame:
    scratch = Scratch(pointers.sparkSession)
    unresolved_count = None
    while True:
        pointers = scratch.advance(pointers)
        unresolved = pointers.where(isnull("is_complete"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each iteration resolves at least the node closest to a root, so no progress means that
        # only cycles remain.
        if unresolved_count in (0, previous_count):
            return pointers
        ancestor_pointers = pointers.toDF("ancestor", "next", "distance", "outcome")
        unresolved = lookup_join(
            unresolved, ancestor_pointers, ["ancestor"]
        ).selectExpr(
            "id",
            "next AS ancestor",
            "depth + distance AS depth",
            "outcome AS is_complete",
        )
        pointers = pointers.where(isnotnull("is_complete")).unionByName(unresolved)


def walk_chains(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``node`` visited at each 1-based ``step`` of each ``walk``.

    ``starts`` has one row per ``walk``, with its start ``node`` and maximum ``length``. A walk
    stops early before a missing or already visited node. Once the first n steps are known, jumping
    n nodes ahead from each of them yields the next n steps. Finished walks are excluded from later
    iterations.
    """
    start_nodes = _join_node_id(
        starts.where(col("length") > 0), "node", nodes, "id", "inner"
    )
    segments = [
        materialize(start_nodes.selectExpr("walk", "length", "id", "1L AS step"))
    ]
    jumps = _join_node_id(nodes, "parent", nodes, "target", "inner").select(
        "id", "target"
    )
    stride, step = 1, col("step")
    with Scratch(starts.sparkSession) as scratch:
        while True:
            active_walks = segments[-1].where(
                (step == stride) & (col("length") > stride)
            )
            if active_walks.isEmpty():
                return lookup_join(union_all(segments), nodes, ["id"]).drop(
                    "length", "id", "parent"
                )
            visited = lookup_join(
                union_all(segments), active_walks.select("walk"), ["walk"], "left_semi"
            )
            next_steps = visited.withColumn("step", step + stride).where(
                step <= col("length")
            )
            # Advance the walks and double the jump pointers in a single join.
            advanced = scratch.advance(
                lookup_join(
                    union_all([next_steps, jumps.toDF("origin", "id")]),
                    jumps,
                    ["id"],
                    "inner",
                )
            )
            segments.append(
                materialize(
                    _get_first_visits(advanced.where(isnull("origin")), visited)
                )
            )
            jumps = advanced.where(isnotnull("origin")).selectExpr(
                "origin AS id", "target"
            )
            stride *= 2


def _get_first_visits(new_steps: DataFrame, visited: DataFrame) -> DataFrame:
    visits_by_node = new_steps.groupBy("walk", "length", col("target").alias("id"))
    return visits_by_node.agg(F.min("step").alias("step")).join(
        visited, ["walk", "id"], "left_anti"
    )
