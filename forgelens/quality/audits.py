"""Audits that reconcile the KPIs with their source records, and source records with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from forgelens.functions.dates import week_start
from forgelens.functions.measures import is_merge_commit, lines_changed
from forgelens.models.current import read_current
from forgelens.operators.relational import lookup_join, union_all
from forgelens.plans.relations import read_marts, read_staged
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS


def kpi_inflation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Split weekly commit counts into distinct commits and excess from re-extractions and renames."""
    mart_dfs = read_marts(spark, source, COMMITS)
    login_counts_df = (
        mart_dfs["dim_contributors"]
        .groupBy("author_id")
        .agg(count_if(col("user_type") == "user").alias("times_counted"))
    )
    return (
        lookup_join(mart_dfs["fact_commits"], login_counts_df, ["author_id"])
        .fillna({"times_counted": 1})
        .where(col("times_counted") > 0)
        .groupBy(week_start("commit_author_date").alias("date_week"))
        .agg(
            F.sum("times_counted").alias("reported_commits"),
            count("*").alias("fact_rows"),
            count_distinct("commit_sha").alias("distinct_commits"),
        )
        .withColumn("excess_from_renames", col("reported_commits") - col("fact_rows"))
        .withColumn("excess_from_repeats", col("fact_rows") - col("distinct_commits"))
    )


def merge_commit_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile merged pull requests with their merge commits.

    Reports the merge style, missing merge commits and line count differences.
    """
    fields = ["is_merged", "merge_commit_sha", "additions", "deletions"]
    merged_prs_df = read_current(spark, source, PULL_REQUESTS, fields).where(
        "is_merged"
    )
    commits_df = read_current(
        spark, source, COMMITS, ["parent_count", "total_changes"]
    ).select(
        col("commit_sha").alias("merge_commit_sha"),
        when(is_merge_commit(), "merge").otherwise("linear").alias("merge_style"),
        col("total_changes").cast("long").alias("commit_lines"),
    )
    return lookup_join(merged_prs_df, commits_df, ["merge_commit_sha"]).select(
        "pr_id",
        "repo",
        "merge_commit_sha",
        coalesce("merge_style", lit("missing")).alias("merge_style"),
        lines_changed().alias("pr_lines"),
        "commit_lines",
        (col("commit_lines") - lines_changed()).alias("line_difference"),
    )


def outdated_reloads(spark: SparkSession, source: str) -> DataFrame:
    """Return pull requests and issues whose latest load has an older state than an earlier load.

    These indicate stale caches or replayed runs. Consumers that deduplicate by load time alone
    get an outdated version of these items.
    """
    fields = {entity: [entity.key, "updated_at"] for entity in (PULL_REQUESTS, ISSUES)}
    items_df = union_all(
        df.dropna()
        .groupBy(
            lit(entity.raw_table).alias("table_name"), col(entity.key).alias("item_id")
        )
        .agg(
            F.max(struct("_extracted_at", "updated_at", "repo")).alias("last_load"),
            F.max("updated_at").alias("newest_updated_at"),
        )
        for entity, df in read_staged(spark, source, fields).items()
    )
    return items_df.where(
        col("last_load.updated_at") < col("newest_updated_at")
    ).select(
        "table_name",
        "item_id",
        "last_load.repo",
        col("last_load._extracted_at").alias("last_loaded_at"),
        col("last_load.updated_at").alias("loaded_updated_at"),
        "newest_updated_at",
    )
