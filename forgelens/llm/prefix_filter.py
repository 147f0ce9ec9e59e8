"""Lossless prefix filtering for set similarity joins (Xiao, Wang, Lin and Yu, 2008).

With items globally ordered by ascending frequency, the overlap of two sets is bounded by the length
of each set's suffix starting at their first shared item. Similar sets therefore share an item in
their prefixes, while sets that only have frequent boilerplate in common do not.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from forgelens.llm.families import meets_jaccard_threshold
from forgelens.operators.relational import salted_lookup_join
from forgelens.sources.scratch import Scratch


def generate_candidate_edges(
    sets: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return edges that connect all node pairs with a Jaccard similarity of at least ``threshold``.

    Pairs may be connected transitively, and false positives are possible. ``sets`` is a
    materialized table with one row per ``node`` and its distinct ``items``. Nodes that share an
    item are linked to a single anchor node, which avoids a quadratic number of edges.
    """
    size, suffix_len, min_size, max_suffix_len = map(
        col, ("size", "rest", "least", "most")
    )
    sets_with_size = sets.withColumn("size", F.size("items").cast("long"))
    node_items = sets_with_size.select("node", "size", explode("items").alias("item"))
    shared_item_counts = node_items.groupBy("item").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "item")
    prefix_items = scratch.save(
        salted_lookup_join(node_items, shared_item_counts, ["item"], "node", "inner")
        .select(
            "item", "node", "size", row_number().over(frequency_window).cast("long")
        )
        .toDF("item", "node", "size", "rest")
        .where(meets_jaccard_threshold(suffix_len, size + suffix_len, threshold))
    )
    # The smaller set of a similar pair has a suffix long enough to match a set of its own size.
    index_prefixes = prefix_items.where(
        meets_jaccard_threshold(suffix_len, 2 * size, threshold)
    ).groupBy("item")
    item_bounds = index_prefixes.agg(
        F.min("node").alias("anchor"),
        F.min(size).alias("least"),
        F.max(suffix_len).alias("most"),
    )
    return (
        salted_lookup_join(prefix_items, item_bounds, ["item"], "node", "inner")
        .where(
            meets_jaccard_threshold(suffix_len, size + min_size, threshold)
            & meets_jaccard_threshold(max_suffix_len, size + max_suffix_len, threshold)
        )
        .where("anchor != node")
        .select("anchor", "node")
        .distinct()
    )
