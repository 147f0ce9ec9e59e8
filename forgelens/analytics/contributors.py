"""Contributor onboarding, retention and activity. Accounts are keyed by id, not by login.

Activity is first aggregated to one row per account and week or month, so window partition size is
bounded by the date range regardless of how active an account is.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    least,
    min_by,
    months_between,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from forgelens.functions.dates import hours_between, month_start, week_start
from forgelens.functions.measures import is_human_authored, sum_or_zero
from forgelens.models.current import human_activity, read_contributions, read_current
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for contributor cohorts, grouped by first active month."""
    active_count = col("active_contributors")
    cohort_size = F.max(active_count).over(Window.partitionBy("cohort_month"))
    return (
        human_activity(read_contributions(spark, source))
        .select("author_id", month_start("activity_at").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("author_id"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_contributors"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            active_count,
        )
        .withColumn("retention", active_count / col("cohort_size"))
    )


def onboarding_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count contributors per repository at each funnel step: issue first, PR opened, PR merged."""

    def first_activity_at(entity: Entity) -> Column:
        return F.min(when(col("kind") == entity.kind, col("activity_at")))

    contributors = (
        human_activity(
            read_contributions(spark, source, {PULL_REQUESTS: ["is_merged"]})
        )
        .groupBy("repo", "author_id")
        .agg(
            first_activity_at(ISSUES).alias("first_issue"),
            first_activity_at(PULL_REQUESTS).alias("first_pr"),
            least(first_activity_at(PULL_REQUESTS), first_activity_at(COMMITS)).alias(
                "first_code"
            ),
            bool_or("is_merged").alias("got_merged"),
        )
    )
    issue_precedes_code = isnull("first_code") | (
        col("first_issue") < col("first_code")
    )
    return (
        contributors.where(isnotnull("first_issue") & issue_precedes_code)
        .groupBy("repo")
        .agg(
            count("*").alias("reporters"),
            count("first_pr").alias("opened_pr"),
            count_if("got_merged").alias("merged_pr"),
            avg(hours_between("first_issue", "first_pr")).alias(
                "avg_hours_to_first_pr"
            ),
        )
    )


def rolling_contributor_work(spark: SparkSession, source: str) -> DataFrame:
    """Report weekly commits per contributor with rolling 4-week totals and week-over-week change."""
    weekly_totals = (
        read_current(
            spark,
            source,
            COMMITS,
            ["author_id", "author_type", "commit_author_date", "total_changes"],
        )
        .where(is_human_authored() & isnotnull("commit_author_date"))
        .groupBy("author_id", week_start("commit_author_date").alias("date_week"))
        .agg(
            count("*").alias("commits"),
            sum_or_zero("total_changes").alias("lines_touched"),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy(unix_date("date_week"))
    rolling_4w = author_window.rangeBetween(-21, 0)
    prev_week = author_window.rangeBetween(-7, -7)
    return weekly_totals.withColumns(
        {
            "commits_4w": F.sum("commits").over(rolling_4w),
            "lines_touched_4w": F.sum("lines_touched").over(rolling_4w),
            "commits_change": col("commits")
            - zeroifnull(F.sum("commits").over(prev_week)),
        }
    )


def contribution_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each contributor's streaks of consecutive active weeks and their longest gap."""
    author_window = Window.partitionBy("author_id").orderBy("week")
    idle_weeks = (datediff("week", lag("week").over(author_window)) / 7 - 1).cast(
        "long"
    )
    starts_streak = ~col("idle_before").eqNullSafe(0)
    streaks = (
        human_activity(read_contributions(spark, source))
        .select("author_id", week_start("activity_at").alias("week"))
        .distinct()
        .withColumn("idle_before", idle_weeks)
        .withColumn(
            "start", F.max(when(starts_streak, col("week"))).over(author_window)
        )
        .groupBy("author_id", "start")
        .agg(count("*").alias("weeks"), F.max("idle_before").alias("break_before"))
    )
    return streaks.groupBy("author_id").agg(
        F.sum("weeks").alias("active_weeks"),
        count("*").alias("streaks"),
        F.max("weeks").alias("longest_streak"),
        min_by("start", struct(-col("weeks"), "start")).alias("longest_streak_start"),
        zeroifnull(F.max("break_before")).alias("longest_break"),
    )
