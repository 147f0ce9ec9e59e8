"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Compute a MinHash signature of each document's word shingles. Documents with identical shingle
   sets are collapsed to one representative.
2. Build each tree by sorting the signatures from a different starting offset, which puts documents
   with a long common prefix next to each other. The required prefix length is adaptive: the more
   documents share a prefix, the deeper the tree is searched.
3. Group candidate pairs with enough signature agreement into clusters (families). The cutoff is
   the minimum similarity of two documents that both match a third.
4. In a region that overflows a leaf, any number of unrelated documents may sort between two
   near-duplicates. All documents in such a dense region also go through ``prefix_filter``, which
   puts every similar pair in the same cluster.
5. Verify matches within each cluster on the full shingle sets; see ``families``.

There are no false positives, barring 64-bit shingle hash collisions. With the default forest, the
false negative rate at a similarity of 0.75 is two per million, in sparse and dense regions alike.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from forgelens.llm.arrays import Ragged, to_ragged_bytes
from forgelens.llm.families import link_similar_sets
from forgelens.llm.membership import bloom_might_contain
from forgelens.llm.prefix_filter import generate_candidate_edges
from forgelens.llm.tasks import Batches, map_batches, map_columns, map_texts
from forgelens.llm.words import hash_shingles, split_words
from forgelens.operators.components import connected_components
from forgelens.operators.relational import (
    keep_greatest,
    lookup_join,
    salted_lookup_join,
)
from forgelens.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. The defaults suit similarity thresholds of about 0.7 and above.

    Trees start ``stride`` values apart in a circular signature and read up to ``max_depth`` values.
    A leaf is the largest group of at most ``leaf_size`` documents that share a prefix of at least
    ``min_depth`` values.
    """

    trees: int = 24
    stride: int = 5
    min_depth: int = 3
    max_depth: int = 10
    leaf_size: int = 4
    seed: int = 0


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    ``text`` is split into words on ASCII whitespace, with only A to Z lowercased. Documents are
    linked if their shingle sets have a Jaccard similarity of at least ``threshold``. Each connected
    component is identified by its smallest ``doc_id``, and that document is kept.

    A text shorter than a shingle counts as one shingle; a null or blank text has none and matches
    nothing. Long texts are not truncated. Rows that share a ``doc_id`` are treated as one document,
    represented by the text with the greatest hash. Rows with a null id are excluded, other columns
    are ignored, and empty input produces empty output.
    """
    decisions = _compute_dedup_decisions(documents, threshold, shingle_words, forest)
    return decisions.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row, with all columns, for each document that ``find_near_duplicates`` keeps.

    Rows with a null ``doc_id`` are retained. Documents without duplicates bypass the shuffle.
    """
    decisions = _compute_dedup_decisions(documents, threshold, shingle_words, forest)
    duplicate_ids = decisions.where("NOT kept OR n_rows > 1").select("doc_id")
    maybe_duplicate = isnotnull("doc_id") & bloom_might_contain(
        duplicate_ids, col("doc_id")
    )
    deduplicated = _select_document_versions(
        documents.where(maybe_duplicate), decisions.where("kept")
    )
    return documents.where(~maybe_duplicate).union(deduplicated)


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    return hash_shingles(split_words(pc.ascii_lower(texts)).hashes(), width).distinct()


def find_sorted_candidate_pairs(
    paths: np.ndarray, forest: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs as row indexes into the sorted ``paths``.

    Each row holds a tree index followed by signature values. Candidates are all pairs within a
    leaf, plus all adjacent rows that share a prefix of at least ``min_depth`` values.
    """
    differs = np.pad(paths[1:] != paths[:-1], ((0, 0), (0, 1)), constant_values=True)
    adjacent_prefix_len = differs.argmax(axis=1) - 1
    leaf_size = forest.leaf_size
    # Longest prefix shared by more rows than fit in a leaf; a row's leaf is one level deeper.
    overflow_depth = sliding_window_view(
        np.pad(adjacent_prefix_len, leaf_size), leaf_size
    ).min(axis=1)
    leaf_depth = np.maximum(
        sliding_window_view(overflow_depth, leaf_size + 1).max(axis=1) + 1,
        forest.min_depth,
    )

    left = [np.flatnonzero(adjacent_prefix_len >= forest.min_depth)]
    right = [left[0] + 1]
    prefix_len = adjacent_prefix_len
    for gap in range(2, leaf_size):
        prefix_len = np.minimum(prefix_len[:-1], adjacent_prefix_len[gap - 1 :])
        left.append(np.flatnonzero(prefix_len >= leaf_depth[: len(prefix_len)]))
        right.append(left[-1] + gap)
    return np.concatenate(left), np.concatenate(right)


def _assign_region_ids(paths: np.ndarray, forest: ForestConfig) -> np.ndarray:
    """Assign a zero-based id to each run of rows with the same tree and ``min_depth`` prefix."""
    prefixes = paths[:, : forest.min_depth + 1]
    return np.append(0, np.cumsum((prefixes[1:] != prefixes[:-1]).any(axis=1)))


def _compute_dedup_decisions(
    documents: DataFrame, threshold: float, width: int, forest: ForestConfig
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text").where(
        isnotnull("doc_id")
    )
    sketch_type = "struct<n_shingles: long, digest: binary, signature: binary>"
    row_sketches = texts.select(
        "doc_id",
        xxhash64("text").alias("version"),
        map_texts(partial(_compute_sketches, width, forest), sketch_type, "text").alias(
            "sketch"
        ),
    ).select("doc_id", "version", "sketch.*")
    first_doc = F.min(struct("doc_id", "version", "signature")).alias("first")
    with Scratch(documents.sparkSession) as scratch:
        one_per_id = keep_greatest(
            row_sketches, ["doc_id"], ["version"], n_rows=count("*")
        )
        sketches = scratch.save(one_per_id)
        representatives = (
            sketches.where("n_shingles > 0").groupBy("digest").agg(first_doc)
        )
        representatives = scratch.save(representatives.select("digest", "first.*"))

        candidates = scratch.save(_generate_candidate_pairs(representatives, forest))
        dense_docs = candidates.where("low = high").select(col("low").alias("doc_id"))
        dense_docs = scratch.save(
            dense_docs.join(representatives.select("doc_id", "version"), "doc_id")
        )
        dense_docs = scratch.save(_with_shingles(dense_docs, texts, width))
        edges = _filter_by_signature_agreement(
            candidates.where("low != high"), representatives, 2 * threshold - 1
        )
        edges = scratch.save(
            edges.union(generate_candidate_edges(dense_docs, threshold, scratch))
        )
        clusters = connected_components(edges).toDF("doc_id", "family")
        clusters = scratch.save(
            clusters.join(representatives.select("doc_id", "version"), "doc_id")
        )
        verified_edges = link_similar_sets(
            _with_shingles(clusters, texts, width), threshold, scratch
        )

        components = connected_components(verified_edges).toDF("doc_id", "component")
        digest_components = representatives.join(components, "doc_id", "left").select(
            "digest", coalesce("component", "doc_id").alias("component")
        )
        component = coalesce("component", "doc_id")
        return materialize(
            salted_lookup_join(
                sketches, digest_components, ["digest"], "doc_id"
            ).select(
                *("doc_id", "version", "n_rows", "n_shingles"),
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def _select_document_versions(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row of ``documents`` per ``doc_id`` in ``versions``, matched on the text hash."""
    join_keys = versions.select(struct("doc_id", "version").alias("key"))
    join_condition = (documents["doc_id"] == join_keys["key"]["doc_id"]) & (
        xxhash64(documents["text"]) == join_keys["key"]["version"]
    )
    return documents.join(join_keys, join_condition, "left_semi").dropDuplicates(
        ["doc_id"]
    )


def _with_shingles(versions: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Replace ``doc_id`` and ``version`` with ``node`` (the id) and ``items`` (shingle hashes)."""

    def compute_shingle_arrays(batch: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(batch, width)
        return (
            shingle_sets.holding(shingle_sets.values.view(np.int64))
            .to_arrow()
            .cast(pa.list_(pa.int64()))
        )

    return (
        texts.where(bloom_might_contain(versions.select("doc_id"), col("doc_id")))
        .withColumn("version", xxhash64("text"))
        .dropDuplicates(["doc_id", "version"])
        .join(versions, ["doc_id", "version"])
        .withColumns(
            {
                "node": col("doc_id"),
                "items": map_texts(compute_shingle_arrays, "array<long>", "text"),
            }
        )
        .drop("doc_id", "version", "text")
    )


def _compute_sketches(width: int, forest: ForestConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, width)
    num_perm = forest.trees * forest.stride
    hashes = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
    multipliers = np.random.default_rng(forest.seed).integers(
        1 << 32, size=num_perm, dtype=np.uint32
    )
    signatures = np.empty((len(shingle_sets), num_perm), "<u2")
    permuted = shingle_sets.holding(np.empty_like(hashes))
    for position, multiplier in enumerate(multipliers | 1):
        np.multiply(hashes, multiplier, out=permuted.values)
        signatures[:, position] = permuted.reduce(np.minimum)
    return pa.StructArray.from_arrays(
        [
            shingle_sets.lengths,
            pa.array([xxh3_128_digest(values) for values in shingle_sets], pa.binary()),
            Ragged(
                signatures.ravel(), np.arange(len(shingle_sets) + 1) * num_perm
            ).to_binary(),
        ],
        ["n_shingles", "digest", "signature"],
    )


def _generate_candidate_pairs(
    representatives: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return candidate pairs from all trees, plus a self-pair for each document in a dense region.

    Range partitioning spreads a dense region across many tasks. The first and last regions of a
    partition may continue into adjacent partitions, so they are treated as dense.
    """
    paths = representatives.select(
        "doc_id", explode(_tree_paths(col("signature"), forest)).alias("path")
    )
    sorted_paths = paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    return map_batches(
        sorted_paths, partial(_scan_sorted_paths, forest), "low long, high long"
    ).distinct()


def _filter_by_signature_agreement(
    pairs: DataFrame, representatives: DataFrame, min_agreement: float
) -> DataFrame:
    """Keep pairs whose fraction of matching signature values is at least ``min_agreement``."""
    for side in ("low", "high"):
        signatures = representatives.select("doc_id", "signature").toDF(
            side, f"{side}_signature"
        )
        pairs = lookup_join(pairs, signatures, [side], "inner")

    def compute_agreement(low: pa.Array, high: pa.Array) -> pa.Array:
        return pa.array(
            (_to_uint16_matrix(low) == _to_uint16_matrix(high)).mean(axis=1)
        )

    agreement = map_columns(
        compute_agreement, "double", "low_signature", "high_signature"
    )
    return pairs.where(agreement >= min_agreement).select("low", "high")


def _tree_paths(signature: Column, forest: ForestConfig) -> Column:
    circular_signature = concat(signature, signature)
    paths = (
        substring(
            circular_signature, 2 * tree * forest.stride + 1, 2 * forest.max_depth
        )
        for tree in range(forest.trees)
    )
    return array(
        *(concat(lit(tree.to_bytes(2, "big")), path) for tree, path in enumerate(paths))
    )


def _to_uint16_matrix(rows: pa.Array) -> np.ndarray:
    return to_ragged_bytes(rows).values.view("<u2").reshape(len(rows), -1)


def _scan_sorted_paths(forest: ForestConfig, batches: Batches) -> Batches:
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        ids, paths = rows["doc_id"].to_numpy(), _to_uint16_matrix(rows["path"])
        region_ids = _assign_region_ids(paths, forest)
        is_dense = np.bincount(region_ids)[region_ids] > forest.leaf_size
        if not carryover:
            is_dense |= region_ids == 0
        pairs = find_sorted_candidate_pairs(paths, forest)
        left, right = (np.append(ids[indexes], ids[is_dense]) for indexes in pairs)
        yield pa.record_batch(
            {"low": np.minimum(left, right), "high": np.maximum(left, right)}
        )
        carryover = [rows[-forest.leaf_size :]]
        last_region_docs = ids[region_ids == region_ids[-1]]
    if carryover:
        yield pa.record_batch({"low": last_region_docs, "high": last_region_docs})
