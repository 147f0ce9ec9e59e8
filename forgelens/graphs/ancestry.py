"""Commit ancestry jobs based on first-parent traversal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull

from forgelens.functions.dates import hours_between
from forgelens.models.current import read_current
from forgelens.operators.chains import find_chain_roots, assign_node_ids, walk_chains
from forgelens.operators.relational import lookup_join
from forgelens.sources.entities import COMMITS, PULL_REQUESTS
from forgelens.sources.scratch import materialize


def commit_history_depth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each commit's root and depth, and identify gaps in the extracted history."""
    commits = assign_node_ids(
        read_current(spark, source, COMMITS, ["parent_shas"]).select(
            col("commit_sha").alias("node"),
            get("parent_shas", 0).alias("parent"),
            "repo",
        )
    )
    return find_chain_roots(commits).withColumnsRenamed(
        {"node": "commit_sha", "root": "root_sha"}
    )


def pull_request_commits(spark: SparkSession, source: str) -> DataFrame:
    """List the branch commits of each merged pull request, with hours from authoring to merge.

    Traversal starts at the merge commit's second parent and follows first parents for up to the
    pull request's ``commit_count`` commits.
    """
    commit_fields = ["author_id", "commit_author_date"]
    commits = assign_node_ids(
        read_current(spark, source, COMMITS, ["parent_shas", *commit_fields]).select(
            col("commit_sha").alias("node"),
            get("parent_shas", 0).alias("parent"),
            get("parent_shas", 1).alias("branch_tip"),
            *commit_fields,
        )
    )
    merge_fields = ["merge_commit_sha", "merged_at", "commit_count"]
    merged_prs = materialize(
        read_current(spark, source, PULL_REQUESTS, ["is_merged", *merge_fields])
        .where("is_merged")
        .select(col("pr_id").alias("walk"), *merge_fields)
    )
    branch_tips = commits.where(isnotnull("branch_tip")).select("node", "branch_tip")
    start_nodes = lookup_join(
        merged_prs,
        branch_tips.toDF("merge_commit_sha", "node"),
        ["merge_commit_sha"],
        "inner",
    )
    branch_commits = walk_chains(
        start_nodes.selectExpr("walk", "node", "commit_count AS length"), commits
    )
    return lookup_join(branch_commits, merged_prs, ["walk"]).select(
        col("walk").alias("pr_id"),
        col("step").cast("int"),
        col("node").alias("commit_sha"),
        "author_id",
        hours_between("commit_author_date", "merged_at").alias("hours_to_merge"),
    )
