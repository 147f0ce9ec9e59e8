"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in menus and ads. A spot signature is a stop word (the
anchor) plus the chain of content words after it, so a document's signature set captures its prose
and ignores boilerplate. Sets are compared by Jaccard similarity, which cannot exceed the ratio of
their sizes. That bound is used to partition the corpus by set size and prune comparisons.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    lpad,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from forgelens.llm.arrays import Ragged
from forgelens.llm.families import link_similar_sets, meets_jaccard_threshold
from forgelens.llm.tasks import map_texts
from forgelens.llm.words import COMMON_WORDS, hash_ngrams, split_normalized_words
from forgelens.operators.components import connected_components
from forgelens.operators.relational import (
    keep_greatest,
    lookup_join,
    salted_lookup_join,
)
from forgelens.sources.scratch import Scratch, materialize

# Rounding must never make a prefix shorter, or a partition narrower, than exact arithmetic would.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """SpotSigs settings: the lowercase anchor words and the number of content words per chain."""

    anchors: tuple[str, ...] = COMMON_WORDS
    chain_length: int = 2


def spot_signatures(
    text: Column | str, spots: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the full text's signature set as a sorted array of 64-bit hashes.

    Case, punctuation and whitespace are ignored. If a text has no anchors, every word is treated as
    one, so lists and texts in other languages can still be distinguished. A null text or one with
    no words yields an empty set. Rows are processed independently, so duplicate rows and other
    columns have no effect.
    """
    return map_texts(partial(_compute_signatures, spots), "array<long>", text)


def fingerprint(signatures: Column | str) -> Column:
    """Serialize a signature set to a string, with 16 hex digits per signature."""
    return array_join(transform(signatures, lambda sig: lpad(F.hex(sig), 16, "0")), "")


def jaccard_similarity(
    left: Column | str, right: Column | str, floor: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Pairs whose sizes alone put them below ``floor`` return 0 without being compared.
    """
    min_size = least(F.size(left), F.size(right)).cast("long")
    total_size = F.size(left).cast("long") + F.size(right)
    overlap = F.size(array_intersect(left, right))
    is_pruned = (min_size == 0) | ~meets_jaccard_threshold(min_size, total_size, floor)
    return (
        when(total_size == 0, 1.0)
        .when(is_pruned, 0.0)
        .otherwise(overlap / (total_size - overlap))
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Return a size bucket that differs by at most 1 between sets that can reach ``threshold``."""
    return F.floor(F.log(greatest(size, lit(1))) / (_EPSILON - log(threshold)))


def match_fingerprints(
    documents_df: DataFrame,
    threshold: float = 0.75,
    spots: SpotSigsConfig = SpotSigsConfig(),
    max_postings: int = 16,
) -> DataFrame:
    """Cluster near-duplicate documents and return a ``class_id`` for each ``doc_id``.

    ``class_id`` is the smallest id reachable through pairs with a Jaccard similarity of at least
    ``threshold``. The result is exact. Matching sets must share one of their rarest signatures, so
    only those are indexed, by length partition (prefix filtering). Posting lists with up to
    ``max_postings`` documents generate candidate pairs directly. Longer lists are merged into
    connected components (families), which are compared in blocks.

    Texts with no signatures match nothing. Rows are deduplicated by ``doc_id``, keeping the greatest
    signature set in sort order. Rows with a null id are dropped, and other columns are ignored.
    """
    signatures_df = documents_df.where(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), spot_signatures("text", spots).alias("items")
    )
    digest = struct(xxhash64("items").alias("a"), xxhash64(lit(1), "items").alias("b"))
    with Scratch(documents_df.sparkSession) as scratch:
        deduped_df = keep_greatest(signatures_df, ["doc_id"], ["items"])
        signatures_df = scratch.save(deduped_df.withColumn("digest", digest))
        agg_exprs = F.min("doc_id").alias("node"), first("items").alias("items")
        sets_df = scratch.save(
            signatures_df.where(F.size("items") > 0).groupBy("digest").agg(*agg_exprs)
        )
        index_df = scratch.save(_build_prefix_index(sets_df, threshold))

        is_short_list = col("entries") <= max_postings
        long_list_edges_df = scratch.save(
            index_df.where(~is_short_list).select("node", "head").distinct()
        )
        families_df = connected_components(long_list_edges_df).toDF("node", "family")
        members_df = families_df.join(sets_df.drop("digest"), "node")
        edges_df = _find_matching_pairs(
            index_df.where(is_short_list), sets_df, threshold
        )
        edges_df = scratch.save(
            edges_df.union(link_similar_sets(members_df, threshold, scratch))
        )

        clusters_df = sets_df.join(connected_components(edges_df), "node", "left")
        clusters_df = clusters_df.select(
            "digest", coalesce("component", "node").alias("class_id")
        )
        class_id = coalesce("class_id", "doc_id").alias("class_id")
        assignments_df = salted_lookup_join(
            signatures_df, clusters_df, ["digest"], "doc_id"
        )
        return materialize(assignments_df.select("doc_id", class_id))


def _compute_signatures(spots: SpotSigsConfig, texts: pa.Array) -> pa.Array:
    words = split_normalized_words(texts)
    hashes = words.hashes()
    is_stop_word = words.among(spots.anchors)
    row_indices = hashes.owners
    content_words = hashes.where(~is_stop_word.values)
    is_anchor = is_stop_word.values | ~is_stop_word.reduce(np.logical_or)[row_indices]
    anchors = hashes.where(is_anchor)
    starts = np.cumsum(~is_stop_word.values)[is_anchor]
    limits = content_words.bounds[1:][row_indices[is_anchor]]
    chain_hashes = hash_ngrams(content_words.values, starts, limits, spots.chain_length)
    signatures = Ragged(
        (chain_hashes ^ anchors.values).view(np.int64), anchors.bounds
    ).distinct()
    return signatures.to_arrow().cast(pa.list_(pa.int64()))


def _build_prefix_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index of each set's rarest signatures.

    Each set is indexed in its own length partition and replicated to the next (``guest`` = 1).
    Each row also has the length of its posting list (``entries``) and the smallest node in that
    list (``head``).
    """
    items_df = sets_df.selectExpr(
        "node", "bigint(size(items)) AS size", "explode(items) AS item"
    )
    item_counts_df = items_df.groupBy("item").count().where("count > 1")
    items_by_frequency = array_sort(collect_list(struct("count", "item")))[
        "item"
    ].alias("shared")
    # A match shares at least this many items, so the first of them has min_overlap - 1 or more after it.
    min_overlap = ceil(col("size") * threshold - _EPSILON)
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    postings_df = (
        lookup_join(items_df, item_counts_df, ["item"], "inner")
        .groupBy("node", "size")
        .agg(items_by_frequency)
        .withColumn("n", F.size("shared"))
        .select("node", "size", "n", posexplode(prefix).alias("at", "item"))
        .select("*", explode(lit([0, 1])).alias("guest"))
        .select(
            *("node", "size", "item", "guest"),
            (col("n") - col("at")).cast("long").alias("remaining"),
            (length_partition(col("size"), threshold) + col("guest")).alias(
                "partition"
            ),
        )
    )
    list_stats_df = postings_df.groupBy("item", "partition").agg(
        count("*").alias("entries"),
        F.min("node").alias("head"),
        count_if(col("guest") == 0).alias("residents"),
    )
    candidate_lists_df = list_stats_df.where("entries > 1 AND residents > 0")
    return lookup_join(postings_df, candidate_lists_df, ["item", "partition"], "inner")


def _find_matching_pairs(
    postings_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Self-join the posting lists and return the pairs that meet ``threshold``.

    A pair is compared only if both sets have enough signatures left, from the shared one onward,
    to reach the threshold (positional filtering).
    """
    low_df, high_df = (
        postings_df.select(
            "item", "partition", struct("node", "size", "remaining").alias(side)
        )
        for side in ("low", "high")
    )
    max_overlap = least("low.remaining", "high.remaining")
    total_size = col("low.size") + col("high.size")
    pairs_df = (
        low_df.join(high_df, ["item", "partition"])
        .where(
            (col("low.node") < col("high.node"))
            & meets_jaccard_threshold(max_overlap, total_size, threshold)
        )
        .select(col("low.node").alias("low"), col("high.node").alias("high"))
        .distinct()
    )
    for side in ("low", "high"):
        items_df = sets_df.select("node", "items").toDF(side, f"{side}_items")
        pairs_df = lookup_join(pairs_df, items_df, [side], "inner")
    is_match = (
        jaccard_similarity("low_items", "high_items", floor=threshold) >= threshold
    )
    return pairs_df.where(is_match).select("low", "high")
