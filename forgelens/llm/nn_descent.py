"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

1. Identical vectors are deduplicated. Neighbour lists are initialized from the leaves of random
   projection trees; random initialization would miss isolated pairs, as no neighbours lead to them.
2. Each iteration compares the neighbours and reverse neighbours of a vector with each other and
   keeps the top candidates in every list, until the lists converge.
3. A list that holds only links (pairs at or above the threshold) doubles in capacity until it has
   free slots. Vectors that saturate the maximum capacity are marked as crowded and form dense
   clusters. Their links are computed exactly, in blocks: both within the cluster and to any other
   vector that is close enough to link with a member.
4. Recall is estimated by comparing a sample against all vectors. If it is too low, another forest
   is built and the descent continues.
"""

import warnings
from dataclasses import dataclass
from functools import partial
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_sort,
    avg,
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    nanvl,
    posexplode,
    struct,
    when,
    xxhash64,
)

from forgelens.llm.arrays import label_connected_components
from forgelens.llm.families import assign_cross_tiles, in_tiles, get_tile_block_indices
from forgelens.llm.projection_trees import (
    build_candidate_cells,
    find_oversized_leaves,
    group_oversized_leaves,
)
from forgelens.llm.tasks import (
    Batches,
    coalesce_batches,
    map_batches,
    map_columns,
    group_sorted_batches,
)
from forgelens.llm.vectors import (
    group_by_dimension,
    pairwise_cosine,
    to_scaled_matrix,
    paired_cosines,
)
from forgelens.operators.components import connected_components
from forgelens.operators.relational import keep_greatest, lookup_join, top_n_per_group
from forgelens.sources.scratch import Scratch, materialize

_BLOCK_VECTORS = 1024
# Allows for rounding error when an angle is computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-5
# A candidate with a null cosine is a path edge: its nodes are connected, possibly transitively.
# Path edges are always kept, so connectivity is preserved when a full list evicts a link.
_CANDIDATE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Attributes:
        neighbours: Initial capacity of each neighbour list.
        max_neighbours: Maximum capacity of each neighbour list.
        horizon: Minimum cosine for a list entry. Less similar vectors do not help the search.
        leaf_size: Approximate number of vectors per tree leaf.
        miss_rate: Target probability that a pair at the threshold shares no leaf. Determines the
            number of trees.
        settled: Convergence tolerance. Iteration stops when there are no new links and at most
            this fraction of all list slots has changed.
        audit_size: Number of vectors sampled to estimate recall.
        min_recall: Target recall.
        max_forests: Maximum number of forests. A warning is issued if recall is still too low.
        seed: Random seed for the forests and the audit sample.
    """

    neighbours: int = 12
    max_neighbours: int = 48
    horizon: float = 0.5
    leaf_size: int = 512
    miss_rate: float = 0.001
    settled: float = 0.001
    audit_size: int = 1000
    min_recall: float = 0.99
    max_forests: int = 4
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id``, ``kept`` and the run's
    ``audited_recall``. Two vectors are linked if the double-precision cosine similarity of their
    ``embedding`` is at least ``threshold``. Each component is identified by its smallest id, and
    that vector is marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions never link. Ties between neighbours go to the smaller id. Rows
    are deduplicated by ``vec_id``, keeping the greatest vector. Rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output.
    """
    with Scratch(embeddings.sparkSession) as scratch:
        vectors = scratch.save(_prepare_vectors(embeddings))
        points = vectors.where(isnotnull("digest")).groupBy("digest")
        representative_cols = F.min("vec_id").alias("node"), first("vector").alias(
            "vector"
        )
        points = scratch.save(
            points.agg(*representative_cols, count("*").alias("copies"))
        )
        search = _NeighbourSearch(points, points.count(), threshold, descent, scratch)
        for forest_index in range(descent.max_forests):
            search.plant(descent.seed + forest_index)
            while search.sweep():
                pass
            results = search.links_and_components()
            recall = search.audit(results, descent.seed + forest_index)
            if recall >= descent.min_recall:
                break
        else:
            warnings.warn(f"the audited recall is only {recall:.3f}", stacklevel=2)

        component = coalesce("component", "vec_id")
        return materialize(
            lookup_join(vectors.drop("vector"), results, ["digest"]).select(
                "vec_id",
                coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
                lit(recall).alias("audited_recall"),
            )
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per id, with a ``digest`` hash that is null for invalid vectors."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
    df = keep_greatest(df.where(isnotnull("vec_id")), ["vec_id"], ["vector"])
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    digest = struct(
        xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b")
    )
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    return df.withColumn("digest", when(is_valid, digest))


class _NeighbourSearch:
    """Builds, refines and evaluates the nearest-neighbour graph of the distinct vectors."""

    def __init__(
        self,
        points: DataFrame,
        size: int,
        threshold: float,
        descent: NNDescentConfig,
        scratch: Scratch,
    ):
        self._points = points
        self._size = size
        self._scratch = scratch
        self._threshold = threshold
        self._descent = descent
        self._graph = points.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA).limit(
            0
        )

    def plant(self, seed: int) -> None:
        """Build a random projection forest and add neighbour candidates from its leaves.

        Oversized leaves are first processed in chunks, which is enough to identify the crowded
        vectors. Their links are computed exactly later; the remaining vectors of such a leaf are
        compared across chunk boundaries.
        """
        forest_params = self._descent.leaf_size, self._descent.miss_rate, seed
        self._offer(
            build_candidate_cells(
                self._points, self._size, self._threshold, *forest_params
            )
        )
        oversized = find_oversized_leaves(
            self._points, self._size, self._threshold, *forest_params
        )
        oversized = self._scratch.save(
            oversized.join(self._crowded(), "node", "left_anti")
        )
        if not oversized.isEmpty():
            groups = group_oversized_leaves(
                oversized, self._threshold, self._descent.leaf_size
            )
            self._offer(groups, keep_news=True)

    def sweep(self) -> bool:
        """Run one NN-descent iteration and return True if the graph has not yet converged.

        The neighbours of each vector are compared pairwise. Neighbourhoods with no new entries or
        only crowded lists are skipped, and identical neighbourhoods are deduplicated.
        """
        edges = self._graph.where(isnotnull("cosine"))
        uncrowded_edges = edges.where(~col("is_crowded"))
        sort_order = [desc("cosine"), "node"]
        reverse_edges = top_n_per_group(
            uncrowded_edges, ["neighbour"], sort_order, self._descent.max_neighbours
        )
        flag_cols = "is_new", "is_crowded"
        members = array_sort(array_append(collect_set("neighbour"), col("node")))
        neighbourhoods = (
            edges.select("node", "neighbour", *flag_cols)
            .union(reverse_edges.select("neighbour", "node", *flag_cols))
            .groupBy("node")
            .agg(
                members.alias("members"),
                (bool_or("is_new") & ~bool_and("is_crowded")).alias("is_due"),
            )
            .where("is_due")
            .select("members")
            .distinct()
            .select(xxhash64("members").alias("cell"), explode("members").alias("node"))
        )
        self._offer(neighbourhoods)
        changes = self._graph.where("is_new AND NOT is_crowded")
        num_new_links, num_updates = changes.agg(
            count_if(self._is_link()), count("cosine")
        ).first()
        return (
            num_new_links > 0
            or num_updates
            > self._descent.settled * self._size * self._descent.neighbours
        )

    def links_and_components(self) -> DataFrame:
        """Return each point's ``component`` and its number of ``links`` to rows of other points."""
        edge_cols = "node", "neighbour"
        endpoints = least(*edge_cols).alias("low"), greatest(*edge_cols).alias("high")
        edges = self._graph.where(self._is_link() | isnull("cosine")).groupBy(
            *endpoints
        )
        edges = self._scratch.save(
            edges.agg(bool_or(isnotnull("cosine")).alias("is_direct"))
        )
        components = connected_components(edges.drop("is_direct"))
        points = self._points.drop("vector").join(components, "node", "left")
        points = points.join(self._crowded(), "node", "left").fillna(
            {"is_crowded": False}
        )
        points = self._scratch.save(
            points.withColumn("component", coalesce("component", "node"))
        )

        direct_edges = edges.where("is_direct")
        for endpoint in ("low", "high"):
            node_attrs = points.select("node", struct("copies", "is_crowded")).toDF(
                endpoint, f"at_{endpoint}"
            )
            direct_edges = lookup_join(direct_edges, node_attrs, [endpoint], "inner")
        direct_edges = direct_edges.where(
            "NOT (at_low.is_crowded OR at_high.is_crowded)"
        )
        counts = direct_edges.selectExpr(
            "stack(2, low, at_high.copies, high, at_low.copies)"
        )
        if not points.where("is_crowded").isEmpty():
            members, centroids = self._crowds(points.where("is_crowded"))
            external_links = self._scratch.save(
                self._links_around_crowds(members, centroids, points)
            )
            counts = counts.union(self._links_in_crowds(members))
            counts = counts.union(external_links.select("node", "links"))
            points = _merge_components(
                points, external_links.select("component", "reached")
            )
        link_counts = (
            counts.toDF("node", "links")
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        results = points.select("node", "digest", "copies", "component").join(
            link_counts, "node", "left"
        )
        return self._scratch.save(results.fillna({"links": 0}))

    def audit(self, results: DataFrame, seed: int) -> float:
        """Return the mean link recall over a sample of vectors, or 1 if none has any true links."""
        shuffled = self._points.orderBy(xxhash64("node", lit(seed)))
        sample_df = shuffled.limit(self._descent.audit_size)
        sample = sample_df.select("node", "vector").toArrow()
        count_links = partial(_count_true_links, sample, self._threshold)
        true_counts = map_batches(
            self._points.drop("digest"), count_links, "node long, n long"
        )
        true_counts = true_counts.groupBy("node").agg(F.sum("n").alias("n"))
        recall = coalesce(avg(col("links") / col("n")), lit(1.0))
        return (
            results.join(broadcast(true_counts), "node")
            .agg(F.round(recall, 9))
            .first()[0]
        )

    def _is_link(self) -> Column:
        return col("cosine") >= self._threshold

    def _crowded(self) -> DataFrame:
        return self._graph.where("is_crowded").select("node", "is_crowded").distinct()

    def _offer(self, members: DataFrame, keep_news: bool = False) -> None:
        """Compare the nodes within each ``cell`` and merge the candidates into the graph.

        With ``keep_news``, entries that no iteration has processed yet keep their ``is_new`` flag.
        """
        descent = self._descent
        cells = (
            lookup_join(
                members, self._points.select("node", "vector"), ["node"], "inner"
            )
            .select(xxhash64("cell", F.size("vector")).alias("cell"), "node", "vector")
            .repartition("cell")
            .sortWithinPartitions("cell", "node")
        )
        candidates = map_batches(
            cells, partial(_compare_cells, self._threshold, descent), _CANDIDATE_SCHEMA
        )
        candidates = candidates.withColumn("cosine", nanvl("cosine", lit(None)))
        is_new = col("is_new") if keep_news else lit(False)
        existing = self._graph.select(
            "node", "neighbour", "cosine", is_new.alias("is_new")
        )
        merged = (
            existing.union(candidates.withColumn("is_new", lit(True)))
            .groupBy("node", "neighbour", isnull("cosine").alias("is_path"))
            .agg(F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new"))
        )
        # A hub node can have any number of candidates, so each task emits only its local top N.
        merged = merged.withColumn("path_to", when(col("is_path"), col("neighbour")))
        partition_cols = ["node", "path_to"]
        top_candidates = top_n_per_group(
            merged,
            partition_cols,
            [desc("cosine"), "neighbour"],
            descent.max_neighbours,
        )
        list_window = Window.partitionBy(partition_cols)
        ranked = top_candidates.withColumn(
            "links", count_if(self._is_link()).over(list_window)
        )
        doublings = greatest(
            ceil(log2((col("links") + 1) / descent.neighbours)), lit(0)
        )
        capacity = least(
            descent.neighbours * F.pow(2, doublings), lit(descent.max_neighbours)
        )
        is_crowded = (col("links") >= descent.max_neighbours).alias("is_crowded")
        retained = ranked.where(col("place") <= capacity)
        graph = retained.select("node", "neighbour", "cosine", "is_new", is_crowded)
        self._graph = self._scratch.save(graph)

    def _crowds(self, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members and the centroids of the dense clusters.

        Each member has its cluster id in ``family`` and its cosine to the centroid in ``to_centre``.
        """
        families = crowded.select("node", col("component").alias("family"))
        members = self._scratch.save(families.join(self._points.drop("digest"), "node"))
        centroids = self._scratch.save(_compute_family_centroids(members))
        centroid_cosine = map_columns(paired_cosines, "double", "vector", "centre")
        members = lookup_join(members, centroids, ["family"]).withColumn(
            "to_centre", centroid_cosine
        )
        return self._scratch.save(members.drop("centre")), centroids

    def _links_in_crowds(self, members: DataFrame) -> DataFrame:
        """Count the links within each dense cluster.

        Vectors within half the threshold angle of the centroid all link with each other, so they
        need no pairwise comparison.
        """
        is_core = col("to_centre") > cos(acos(self._threshold) / 2) + 1e-12
        members = members.withColumn("is_core", is_core).drop("to_centre")
        core = members.where("is_core").drop("vector")
        totals = core.groupBy("family").agg(F.sum("copies").alias("total"))
        core_links = lookup_join(core, totals, ["family"]).select(
            "node", col("total") - col("copies")
        )
        tiles = in_tiles(members.withColumn("weight", lit(1)), _BLOCK_VECTORS)
        count_links = partial(_count_tile_links, self._threshold)
        return map_batches(tiles, count_links, "node long, links long").union(
            core_links
        )

    def _links_around_crowds(
        self, members: DataFrame, centroids: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Return the clusters' external ``links``, counted at both ends, and the components they join.

        A vector can link with a member only if its angle to the centroid is within the threshold
        angle plus the cluster radius, so all others are pruned. Each pair of clusters is compared
        once, with the candidates taken from the cluster with the larger id.
        """
        radius = F.acos(greatest(least(F.min("to_centre"), lit(1.0)), lit(-1.0)))
        max_angle = (radius + acos(self._threshold) + _ANGLE_TOLERANCE).alias("reach")
        clusters = centroids.join(members.groupBy("family").agg(max_angle), "family")
        clusters = clusters.withColumnRenamed("family", "node").withColumn(
            "family", F.size("centre")
        )
        vectors = self._points.select("node", "vector")
        vectors_by_dim = vectors.withColumn("family", F.size("vector"))
        tiles = assign_cross_tiles(clusters, vectors_by_dim, _BLOCK_VECTORS)
        candidates = self._scratch.save(
            map_batches(tiles, _find_nearby_candidates, "family long, node long")
            .join(points, "node")
            .where("NOT is_crowded OR component > family")
            .join(vectors, "node")
            .select("family", "node", "vector", "copies", "component")
        )
        cluster_members = members.drop("to_centre").withColumn(
            "component", col("family")
        )
        tiles = assign_cross_tiles(cluster_members, candidates, _BLOCK_VECTORS)
        link_tiles = partial(_link_cross_tiles, self._threshold)
        return map_batches(
            tiles, link_tiles, "node long, links long, component long, reached long"
        )


def _merge_components(points: DataFrame, component_edges: DataFrame) -> DataFrame:
    """Relabel the points, merging the components joined by a (``component``, ``reached``) edge."""
    component_edges = component_edges.where("component != reached")
    if component_edges.isEmpty():
        return points
    component_mapping = connected_components(component_edges).toDF(
        "component", "merged"
    )
    joined = lookup_join(points, component_mapping, ["component"])
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _compute_family_centroids(members: DataFrame) -> DataFrame:
    """Compute the centroid of each family as ``centre``.

    Noisy copies of a vector are sqrt(2) times closer to their centroid than to each other. Each
    vector is first scaled by its largest absolute element, so that large norms do not dominate.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector")).cast("double")
    sums = (
        members.withColumn("largest", max_abs)
        .select("family", "largest", posexplode("vector").alias("axis", "value"))
        .groupBy("family", "axis")
        .agg(F.sum(col("value") / col("largest")).alias("total"))
    )
    sorted_sums = array_sort(collect_list(struct("axis", "total")))
    return sums.groupBy("family").agg(sorted_sums["total"].alias("centre"))


def _compare_cells(
    threshold: float, descent: NNDescentConfig, batches: Batches
) -> Batches:
    return coalesce_batches(
        _compare_cell(cell, threshold, descent)
        for cell in group_sorted_batches(batches, "cell")
    )


def _compare_cell(
    cell: pa.RecordBatch, threshold: float, descent: NNDescentConfig
) -> dict[str, np.ndarray]:
    """Return each vector's top candidates in a cell and a path edge to its smallest reachable node."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    matrix = to_scaled_matrix(cell["vector"])
    cosines = pairwise_cosine(matrix, matrix)
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= threshold
    is_candidate = cosines >= min(descent.horizon, threshold)
    capacity = np.minimum(
        is_link.sum(axis=1) + descent.neighbours, descent.max_neighbours
    )
    for row in np.flatnonzero(is_candidate.sum(axis=1) > capacity):
        is_candidate[
            row, np.argpartition(-cosines[row], capacity[row])[capacity[row] :]
        ] = False
    rows, columns = np.nonzero(is_candidate)
    roots = label_connected_components(len(nodes), *np.nonzero(is_link))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {
        "node": nodes[np.concatenate([rows, non_roots])],
        "neighbour": nodes[np.concatenate([columns, roots[non_roots]])],
        "cosine": np.concatenate(
            [cosines[rows, columns], np.full(len(non_roots), np.nan)]
        ),
    }


def _compute_tile_links(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count in a tile and the adjacency matrix of left and right rows."""
    matrix = to_scaled_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()
    left, right = get_tile_block_indices(tile)
    is_similar = pairwise_cosine(matrix[left], matrix[right]) >= threshold
    is_link = is_similar & (left[:, None] != right)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        is_link @ copies[right],
        copies[left] @ is_link,
    )
    return link_counts, is_link


def _count_tile_links(threshold: float, batches: Batches) -> Batches:
    return coalesce_batches(
        {
            "node": tile["node"].to_numpy(),
            "links": _compute_tile_links(tile, threshold)[0],
        }
        for tile in group_sorted_batches(batches, "tile")
    )


def _find_nearby_candidates(batches: Batches) -> Batches:
    def find_in_tile(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        clusters, points = map(tile.take, get_tile_block_indices(tile))
        max_angle = clusters["reach"].to_numpy()
        min_cosine = np.where(max_angle < np.pi, np.cos(max_angle), -np.inf)
        # A zero centroid gives NaN cosines, so it prunes no candidates.
        with np.errstate(invalid="ignore"):
            cosines = pairwise_cosine(
                to_scaled_matrix(clusters["centre"]), to_scaled_matrix(points["vector"])
            )
        rows, columns = np.nonzero(~(cosines < min_cosine[:, None]))
        families = clusters["node"].to_numpy()
        nodes = points["node"].to_numpy()
        return {"family": families[rows], "node": nodes[columns]}

    return coalesce_batches(map(find_in_tile, group_sorted_batches(batches, "tile")))


def _link_cross_tiles(threshold: float, batches: Batches) -> Batches:
    def link_tile(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        (left, right), (link_counts, is_link) = get_tile_block_indices(
            tile
        ), _compute_tile_links(tile, threshold)
        rows, columns = np.nonzero(is_link)
        roots = label_connected_components(len(tile), left[rows], right[columns])
        components = tile["component"].to_numpy()
        linked_rows = np.flatnonzero(link_counts)
        return {
            "node": tile["node"].to_numpy()[linked_rows],
            "links": link_counts[linked_rows],
            "component": components[linked_rows],
            "reached": components[roots[linked_rows]],
        }

    return coalesce_batches(map(link_tile, group_sorted_batches(batches, "tile")))


def _count_true_links(sample: pa.Table, threshold: float, batches: Batches) -> Batches:
    nodes = sample["node"].to_numpy()
    link_counts = np.zeros(len(sample), np.int64)
    vectors = sample["vector"]
    queries_by_dim = {
        dim: (idx, to_scaled_matrix(vectors.take(idx)))
        for dim, idx in group_by_dimension(vectors).items()
    }
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_VECTORS):
            block = batch[start : start + _BLOCK_VECTORS]
            indices_by_dim = group_by_dimension(block["vector"])
            for dimension in indices_by_dim.keys() & queries_by_dim.keys():
                (rows, queries), candidates = queries_by_dim[dimension], block.take(
                    indices_by_dim[dimension]
                )
                is_link = (
                    pairwise_cosine(queries, to_scaled_matrix(candidates["vector"]))
                    >= threshold
                )
                is_other_node = nodes[rows, None] != candidates["node"].to_numpy()
                link_counts[rows] += (is_link & is_other_node) @ candidates[
                    "copies"
                ].to_numpy()
    return coalesce_batches(
        [{"node": nodes[link_counts > 0], "n": link_counts[link_counts > 0]}]
    )
