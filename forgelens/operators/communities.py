"""Community detection by modularity optimization, based on the Louvain method (Blondel et al., 2008).

Individual nodes first move between communities, then whole communities are merged level by level.
Modularity penalizes a move by the size of the target community, which prevents a hub from absorbing
the entire graph as it would in plain label propagation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from forgelens.operators.relational import shuffle_lookup_join, union_all
from forgelens.sources.scratch import Scratch, materialize


class _PartitionState(NamedTuple):
    """A community assignment with its quality and convergence metrics.

    ``members`` holds each node's current ``community`` and its ``best`` candidate community.
    ``merit`` is the modularity up to a positive factor and a constant, in exact arithmetic.
    ``restless`` is the number of nodes that are not in their best community.
    """

    members: DataFrame
    merit: int
    restless: int


def find_communities(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community``, iterating until modularity stops improving.

    ``edges`` lists every undirected edge in both directions as ``node``, ``neighbour`` and an
    integer ``weight``. ``seeds`` holds the initial ``community`` of every node.
    """
    with Scratch(edges.sparkSession) as scratch:
        assignments, _ = _run_local_moves(edges, seeds, scratch)
        communities = assignments
        while True:
            edges = scratch.save(_aggregate_community_edges(edges, assignments))
            singletons = assignments.select(
                col("community").alias("node"), "community"
            ).distinct()
            assignments, has_improved = _run_local_moves(edges, singletons, scratch)
            if not has_improved:
                return materialize(communities)
            merged = shuffle_lookup_join(
                communities, assignments.toDF("community", "union"), ["community"]
            )
            communities = merged.select("node", col("union").alias("community"))


def _aggregate_community_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    source_labelled = shuffle_lookup_join(edges, assignments, ["node"])
    labelled = shuffle_lookup_join(
        source_labelled, assignments.toDF("neighbour", "other"), ["neighbour"]
    )
    return (
        labelled.groupBy("community", "other")
        .sum("weight")
        .toDF("node", "neighbour", "weight")
    )


def _run_local_moves(
    edges: DataFrame, seeds: DataFrame, scratch: Scratch
) -> tuple[DataFrame, bool]:
    """Move nodes to their best community while modularity improves, and report whether it did.

    All nodes move simultaneously, so iterations alternate between allowing moves only to lower and
    only to higher community labels, which prevents pairs of nodes from swapping. An iteration that
    does not improve modularity is discarded.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    graph_volume = edges.agg(F.sum("weight")).first()[0] or 1

    def evaluate(members: DataFrame) -> _PartitionState:
        scored = scratch.save(_find_best_communities(edges, members, graph_volume))
        totals = scored.agg(
            F.sum("merit"), count_if(col("best") != col("community"))
        ).first()
        return _PartitionState(scored, int(totals[0] or 0), totals[1])

    initial = current = evaluate(
        scratch.save(seeds.join(degrees.hint("merge"), "node"))
    )
    label_fn = least
    next_label_fn = greatest
    failures = 0
    while current.restless and failures < 2:
        candidate = evaluate(
            current.members.withColumn("community", label_fn("community", "best"))
        )
        current, failures = (
            (candidate, 0)
            if candidate.merit > current.merit
            else (current, failures + 1)
        )
        label_fn, next_label_fn = next_label_fn, label_fn
    return current.members.select("node", "community"), current is not initial


def _find_best_communities(
    edges: DataFrame, members: DataFrame, graph_volume: int
) -> DataFrame:
    """Compute each node's ``merit`` contribution and the community with the highest modularity gain."""
    neighbours = members.select(col("node").alias("neighbour"), "community")
    neighbour_edges = shuffle_lookup_join(
        edges.where("node != neighbour"), neighbours, ["neighbour"], "inner"
    )
    candidates = (
        union_all(
            [
                neighbour_edges,
                members.select("node", "community", lit(0).alias("weight")),
            ]
        )
        .groupBy("node", col("community").alias("option"))
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = members.groupBy(col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = col("option") == col("community")
    weight_to_community, degree = (
        col(name).cast("decimal(19, 0)") for name in ("pull", "degree")
    )
    volume_excluding_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = weight_to_community * graph_volume - degree * volume_excluding_node
    return (
        shuffle_lookup_join(
            shuffle_lookup_join(candidates, volumes, ["option"]), members, ["node"]
        )
        .groupBy("node", "degree", "community")
        .agg(
            max_by("option", struct(gain, is_current, "option")).alias("best"),
            F.sum(when(is_current, gain)).alias("merit"),
        )
    )
