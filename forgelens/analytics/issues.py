"""Issue reports: resolution by label, assignee workload and fix lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    struct,
    when,
)

from forgelens.functions.dates import hours_between
from forgelens.functions.measures import is_open_non_draft
from forgelens.functions.text import normalized_set
from forgelens.models.current import read_current
from forgelens.operators.relational import lookup_join
from forgelens.sources.entities import ISSUES, PULL_REQUESTS


def issue_resolution_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Report issue volume, outcome and time to close per repository and label.

    Labels are trimmed and compared case-insensitively. Unlabelled issues are grouped under null.
    """
    fields = ["label_names", "issue_state", "state_reason", "created_at", "closed_at"]
    is_closed = col("issue_state") == "closed"
    hours_to_close = when(is_closed, hours_between("created_at", "closed_at"))
    return (
        read_current(spark, source, ISSUES, fields)
        .withColumn("label", explode_outer(normalized_set("label_names")))
        .groupBy("repo", "label")
        .agg(
            count("*").alias("num_issues"),
            count_if(col("issue_state") == "open").alias("open_issues"),
            count_if(is_closed).alias("closed_issues"),
            count_if(is_closed & (col("state_reason") == "completed")).alias(
                "completed_issues"
            ),
            avg(hours_to_close).alias("avg_hours_to_close"),
        )
    )


def assignee_workload(spark: SparkSession, source: str) -> DataFrame:
    """Report the workload per login: assigned open issues and authored open, non-draft PRs."""
    issues = read_current(
        spark, source, ISSUES, ["issue_state", "assignee_login", "created_at"]
    )
    pull_requests = read_current(
        spark,
        source,
        PULL_REQUESTS,
        ["pr_state", "is_draft", "author_login", "created_at"],
    )
    assigned_issues = issues.where(col("issue_state") == "open").select(
        col("assignee_login").alias("login"), "repo", "created_at", "issue_id"
    )
    authored_prs = pull_requests.where(is_open_non_draft()).select(
        col("author_login").alias("login"), "repo", "created_at", "pr_id"
    )
    return (
        assigned_issues.unionByName(authored_prs, allowMissingColumns=True)
        .where(isnotnull("login"))
        .groupBy("login")
        .agg(
            count("issue_id").alias("open_issues"),
            count("pr_id").alias("open_prs"),
            count_distinct("repo").alias("repos"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def issue_fix_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute each issue's lead time to the first merged pull request that claims to close it."""
    fixes = (
        read_current(
            spark, source, PULL_REQUESTS, ["is_merged", "merged_at", "closes_issues"]
        )
        .where(col("is_merged") & isnotnull("merged_at"))
        .withColumn("issue_number", explode("closes_issues"))
        .groupBy("repo", "issue_number")
        .agg(
            count("*").alias("fixing_prs"),
            F.min(struct("merged_at", "pr_id")).alias("first"),
        )
    )
    issues = read_current(spark, source, ISSUES, ["issue_number", "created_at"])
    return lookup_join(issues, fixes, ["repo", "issue_number"], "inner").select(
        "issue_id",
        "repo",
        "fixing_prs",
        col("first.pr_id").alias("first_pr_id"),
        hours_between("created_at", "first.merged_at").alias("lead_hours"),
    )
