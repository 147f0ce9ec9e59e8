"""Connected components by alternating small-star and large-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps grows with the logarithm of a component's size rather than with its diameter, and
the number of edges never grows. Adjacency lists are never collected, so even high-degree nodes
only need a ``min`` aggregation.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from forgelens.operators.relational import lookup_join
from forgelens.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    An edge with one null endpoint adds the other endpoint as a node without connecting it.
    """
    src, dst = edges.columns
    links = edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    scratch = Scratch(edges.sparkSession)
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        relinked = next(steps)(links.select("high", "low"))
        deduplicated = relinked.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        links = scratch.advance(deduplicated)
        unchanged_steps = unchanged_steps + 1 if links.where("moved").isEmpty() else 0

    nodes = edges.select(
        explode(array_compact(array(src, dst))).alias("node")
    ).distinct()
    component_labels = links.select(col("high").alias("node"), "low")
    return nodes.join(component_labels, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    is_relinked = col("low") != col("lowest")
    return lookup_join(links, _get_min_neighbours(links), ["high"]).select(
        when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_relinked.alias("moved"),
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )
