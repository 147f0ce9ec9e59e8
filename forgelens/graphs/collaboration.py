"""Collaboration graph jobs: maintainer ranking and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    log2,
    struct,
    substr,
    when,
    zeroifnull,
)

from forgelens.functions.measures import is_human_authored, sum_or_zero
from forgelens.models.current import read_current
from forgelens.operators.communities import find_communities
from forgelens.operators.pagerank import pagerank
from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.entities import COMMITS, PULL_REQUESTS
from forgelens.sources.scratch import materialize

# Prefix for repository node ids in the collaboration graph. Account nodes use the plain account id.
_REPO_PREFIX = "repo:"


def maintainer_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by how much merged work depends on them, directly or transitively.

    The score is PageRank over edges from each author to the accounts that merged their pull
    requests.
    """
    edges = materialize(
        read_current(
            spark, source, PULL_REQUESTS, ["is_merged", "author_id", "merged_by_id"]
        )
        .where(col("is_merged") & (col("author_id") != col("merged_by_id")))
        .groupBy(col("author_id").alias("source"), col("merged_by_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    merge_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("merges")
    )
    return (
        pagerank(edges, iterations, damping)
        .join(merge_counts, "node", "left")
        .select(
            col("node").alias("account_id"),
            "score",
            zeroifnull("merges").alias("merged_for_others"),
        )
    )


def build_collaboration_edges(
    pull_requests: DataFrame, commits: DataFrame
) -> DataFrame:
    """Build undirected, weighted author-to-merger and author-to-repository edges.

    Each repository is its own node, which connects its committers without pairwise edges. Edge
    weights are log-scaled counts, so that the most active contributors do not dominate.
    """
    merge_edges = pull_requests.where(
        col("is_merged")
        & is_human_authored()
        & (col("merged_by_type") == "User")
        & (col("merged_by_id") != col("author_id"))
    ).select("author_id", col("merged_by_id").cast("string").alias("other"))
    repo_edges = commits.where(is_human_authored()).select(
        "author_id", concat(lit(_REPO_PREFIX), "repo").alias("other")
    )
    author = col("author_id").cast("string")
    other = col("other")
    directed_edges = [
        struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in ((author, other), (other, author))
    ]
    return (
        union_all([merge_edges, repo_edges])
        .select(inline(array(*directed_edges)))
        .groupBy("node", "neighbour")
        .agg((1 + floor(log2(count("*")))).alias("weight"))
    )


def contributor_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect contributor communities from merge relationships and shared repositories.

    Returns one row per contributor. ``community_id`` is the community's smallest account id,
    ``main_repo`` is the one of its ``community_repos`` with the highest weighted degree, and
    ``inside_share`` is the fraction of the contributor's edge weight within the community. Each
    contributor is seeded into the community of the repository they commit to most.
    """
    author_fields = ["author_id", "author_type"]
    merge_fields = [*author_fields, "is_merged", "merged_by_id", "merged_by_type"]
    edges = materialize(
        build_collaboration_edges(
            read_current(spark, source, PULL_REQUESTS, merge_fields),
            read_current(spark, source, COMMITS, author_fields),
        )
    )
    repo_edge = when(
        col("neighbour").startswith(_REPO_PREFIX), struct("weight", "neighbour")
    )
    seeds = edges.groupBy("node").agg(
        coalesce(F.max(repo_edge)["neighbour"], "node").alias("community")
    )
    return _summarize_teams(edges, find_communities(edges, seeds))


def _summarize_teams(edges: DataFrame, communities: DataFrame) -> DataFrame:
    labelled_edges = lookup_join(
        lookup_join(edges, communities, ["node"]),
        communities.toDF("neighbour", "other"),
        ["neighbour"],
    )
    internal_weight = sum_or_zero(when(col("community") == col("other"), col("weight")))
    nodes = materialize(
        labelled_edges.groupBy("node", "community")
        .agg(
            F.sum("weight").alias("degree"),
            (internal_weight / F.sum("weight")).alias("inside_share"),
        )
        .withColumn("account_id", col("node").try_cast("bigint"))
    )
    is_repo = isnull("account_id")
    main_repo = F.max(when(is_repo, struct("degree", "node")))["node"]
    community_stats = nodes.groupBy("community").agg(
        F.min("account_id").alias("community_id"),
        count("account_id").alias("community_size"),
        count_if(is_repo).alias("community_repos"),
        substr(main_repo, lit(len(_REPO_PREFIX) + 1)).alias("main_repo"),
    )
    return lookup_join(nodes.where(~is_repo), community_stats, ["community"]).select(
        "account_id", *community_stats.columns[1:], "inside_share"
    )
