"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.scratch import Scratch

CHECKPOINT_INTERVAL = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edge list. Scores sum to 1.

    ``edges`` has one row per non-null ``source`` and ``target``, with a positive ``weight``. The
    score of a sink (a node with no outgoing edges) is distributed uniformly across all nodes.
    """
    score_scratch = Scratch(edges.sparkSession)
    with Scratch(edges.sparkSession) as graph_scratch:
        nodes = graph_scratch.save(
            edges.unpivot(["weight"], ["source", "target"], "end", "node")
            .groupBy("node")
            .agg(F.sum(when(col("end") == "source", col("weight"))).alias("outgoing"))
        )
        uniform_prob = 1 / max(nodes.count(), 1)
        transitions = graph_scratch.save(
            _build_transition_matrix(edges, nodes, uniform_prob, damping)
        )
        scores = (
            _add_sink_pool_rows(nodes)
            .groupBy("node")
            .agg((count("*") * uniform_prob).alias("score"))
        )
        next_score = F.sum(expr("share * score + grant")).alias("score")
        for iteration in range(1, iterations + 1):
            source_scores = scores.withColumnRenamed("node", "source")
            scores = (
                lookup_join(transitions, source_scores, ["source"], "inner")
                .groupBy("node")
                .agg(next_score)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                scores = score_scratch.advance(scores)
        return score_scratch.advance(scores.where(isnotnull("node")))


def _add_sink_pool_rows(df: DataFrame) -> DataFrame:
    """Copy sink rows to the sink pool, a virtual null node that holds the total score of all sinks."""
    pool_rows = df.where(isnull("outgoing")).withColumn("node", lit(None))
    return df.unionByName(pool_rows)


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float, damping: float
) -> DataFrame:
    """Build the sparse transition matrix for one iteration.

    Each ``node`` receives ``share`` of the ``source`` score plus ``grant``, the teleport term.
    Routing all sinks through the sink pool takes one row per node instead of one per sink-node
    pair, and lets each iteration run as a single join with no blocking global sum.
    """
    source_nodes = nodes.withColumnRenamed("node", "source")
    edge_transitions = lookup_join(edges, source_nodes, ["source"]).select(
        "source",
        col("target").alias("node"),
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    sink_transitions = nodes.select("node", lit(damping * uniform_prob).alias("share"))
    teleports = nodes.select(
        col("node").alias("source"),
        "node",
        lit((1 - damping) * uniform_prob).alias("grant"),
    )
    transitions = union_all([edge_transitions, sink_transitions, teleports]).fillna(
        0.0, ["share", "grant"]
    )
    return _add_sink_pool_rows(lookup_join(transitions, nodes, ["node"])).drop(
        "outgoing"
    )
