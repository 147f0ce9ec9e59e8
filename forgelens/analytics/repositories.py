"""Repository comparisons: throughput, backlog and key contributors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    substring_index,
    unix_date,
    when,
    year,
)

from forgelens.defaults import AS_OF
from forgelens.functions.dates import (
    calendar_date,
    timestamp_ntz_lit,
    monday_on_or_after,
    month_start,
    week_start,
)
from forgelens.functions.measures import is_human_authored, is_merge_commit, sum_or_zero
from forgelens.models.current import read_contributions, read_current
from forgelens.operators.relational import top_n_per_group, union_all
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS

_AUTHOR_COLUMNS = ("author_id", "author_type")


def _unpivot_events(df: DataFrame, authored: str, **event_times: Column) -> DataFrame:
    """Unpivot ``event_times`` into one row per item and event, dropping null timestamps.

    ``person`` holds the human author's id for the event named by ``authored``, otherwise null.
    """
    contributor_id = when(
        is_human_authored() & (col("event") == authored), col("author_id")
    )
    return (
        df.withColumns(event_times)
        .unpivot(["repo", *_AUTHOR_COLUMNS], list(event_times), "event", "time")
        .where(isnotnull("time"))
        .select(
            "repo",
            month_start("time").alias("date_month"),
            "event",
            contributor_id.alias("person"),
        )
    )


def repo_monthly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count pull requests, issues, commits and active contributors per repository and month."""
    pr_events = _unpivot_events(
        read_current(
            spark,
            source,
            PULL_REQUESTS,
            [*_AUTHOR_COLUMNS, "created_at", "is_merged", "merged_at"],
        ),
        authored="prs_opened",
        prs_opened=col("created_at"),
        prs_merged=when(col("is_merged"), col("merged_at")),
    )
    issue_events = _unpivot_events(
        read_current(
            spark,
            source,
            ISSUES,
            [*_AUTHOR_COLUMNS, "created_at", "issue_state", "closed_at"],
        ),
        authored="issues_opened",
        issues_opened=col("created_at"),
        issues_closed=when(col("issue_state") == "closed", col("closed_at")),
    )
    commit_events = _unpivot_events(
        read_current(
            spark,
            source,
            COMMITS,
            [*_AUTHOR_COLUMNS, "commit_author_date", "parent_count"],
        ),
        authored="commits",
        commits=col("commit_author_date"),
        merge_commits=when(is_merge_commit(), col("commit_author_date")),
    )
    event_types = "prs_opened prs_merged issues_opened issues_closed commits merge_commits".split()
    return (
        union_all([pr_events, issue_events, commit_events])
        .groupBy("repo", "date_month")
        .agg(
            *(count_if(col("event") == event).alias(event) for event in event_types),
            count_distinct("person").alias("active_contributors"),
        )
    )


def weekly_open_backlog(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconstruct the count and mean age of open pull requests and issues as of each Monday.

    Each item emits one event when it enters the backlog and one when it leaves. Only these deltas
    are shuffled; a running sum over at most one row per week then gives each Monday's backlog.
    """
    cutoff_week = date_add(week_start(timestamp_ntz_lit(as_of)), 7)
    backlog_events = (
        union_all(
            read_current(spark, source, entity, ["created_at", "closed_at"]).select(
                "repo",
                lit(entity.kind).alias("kind"),
                unix_date(calendar_date("created_at")).alias("created_day"),
                monday_on_or_after("created_at").alias("enters"),
                least(monday_on_or_after("closed_at"), cutoff_week).alias("leaves"),
            )
            for entity in (PULL_REQUESTS, ISSUES)
        )
        .where(col("enters") < col("leaves"))
        .unpivot(
            ["repo", "kind", "created_day"], ["enters", "leaves"], "change", "week"
        )
    )
    sign = when(col("change") == "enters", 1).otherwise(-1)
    weekly_deltas = backlog_events.groupBy("repo", "kind", "week").agg(
        F.sum(sign).alias("items"),
        F.sum(sign * col("created_day")).alias("created_days"),
    )
    week_window = Window.partitionBy("repo", "kind").orderBy("week")
    backlog = weekly_deltas.withColumns(
        {
            "open_items": F.sum("items").over(week_window),
            "created_days": F.sum("created_days").over(week_window),
            "last_week": date_sub(lead("week").over(week_window), 7),
        }
    ).where(col("open_items") > 0)
    mondays = sequence(unix_date("week"), unix_date("last_week"), lit(7))
    total_age = col("monday") * col("open_items") - col("created_days")
    return backlog.withColumn("monday", explode(mondays)).select(
        "repo",
        "kind",
        date_from_unix_date("monday").alias("date_week"),
        "open_items",
        (total_age / col("open_items")).alias("avg_age_days"),
    )


def activity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count items by kind and by author type per repository, per owner and overall."""
    kind = col("kind")
    is_linked = isnotnull("author_id")
    count_conditions = {
        "prs": kind == PULL_REQUESTS.kind,
        "issues": kind == ISSUES.kind,
        "commits": kind == COMMITS.kind,
        "human_items": is_human_authored(),
        "non_user_items": is_linked & ~is_human_authored(),
        "unlinked_items": ~is_linked,
    }
    contributor_counts = (
        read_contributions(spark, source)
        .groupBy("repo", when(is_human_authored(), col("author_id")).alias("person"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("owner", substring_index("repo", "/", 1))
    )
    # Unlike ``rollup``, a global aggregate returns a total row even for empty input. All three
    # levels reuse the same shuffle.
    grouping_sets = {"repo": ["owner", "repo"], "owner": ["owner"], "total": []}
    return union_all(
        contributor_counts.groupBy(*keys)
        .agg(
            *(sum_or_zero(name).alias(name) for name in count_conditions),
            count_distinct("person").alias("contributors"),
        )
        .select(lit(level).alias("level"), "*")
        for level, keys in grouping_sets.items()
    )


def top_contributors(spark: SparkSession, source: str, places: int = 5) -> DataFrame:
    """List the top contributors per repository and year by merged pull requests, then commits."""
    merged_prs = (
        read_current(
            spark, source, PULL_REQUESTS, [*_AUTHOR_COLUMNS, "is_merged", "merged_at"]
        )
        .where("is_merged")
        .withColumn("calendar_year", year("merged_at"))
    )
    commits = read_current(
        spark,
        source,
        COMMITS,
        [*_AUTHOR_COLUMNS, "commit_author_date", "total_changes"],
    ).withColumn("calendar_year", year("commit_author_date"))
    totals = (
        union_all([merged_prs, commits])
        .where(is_human_authored() & isnotnull("calendar_year"))
        .groupBy("repo", "calendar_year", "author_id")
        .agg(
            count("pr_id").alias("merged_prs"),
            count("commit_sha").alias("commits"),
            sum_or_zero("total_changes").alias("lines_touched"),
        )
    )
    order_by = [desc("merged_prs"), desc("commits"), "author_id"]
    return top_n_per_group(totals, ["repo", "calendar_year"], order_by, places).select(
        "repo",
        "calendar_year",
        "place",
        "author_id",
        "merged_prs",
        "commits",
        "lines_touched",
    )


def contributor_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure commit concentration per repository: top share, core contributors and Gini index.

    Contributors with the same commit count are grouped into a tier. A repository with n commits has
    fewer than sqrt(2n) tiers, so sorting them is cheap, and the Gini index can be computed from
    sums over tiers instead of pairwise differences between contributors.
    """
    tiers = (
        read_current(spark, source, COMMITS, _AUTHOR_COLUMNS)
        .where(is_human_authored())
        .groupBy("repo", "author_id")
        .agg(count("*").alias("each"))
        .groupBy("repo", "each")
        .agg(count("*").alias("people"))
    )
    author_commits = col("each")
    tier_size = col("people")
    cumulative_window = Window.partitionBy("repo").orderBy(author_commits.desc())
    repo_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tier_totals = tiers.withColumns(
        {
            "commits": F.sum(author_commits * tier_size).over(repo_window),
            "contributors": F.sum(tier_size).over(repo_window),
            "commits_above": F.sum(author_commits * tier_size).over(cumulative_window)
            - author_commits * tier_size,
            "people_above": F.sum(tier_size).over(cumulative_window) - tier_size,
        }
    )
    commits = col("commits")
    contributors = col("contributors")
    authors_above = col("people_above")
    commits_to_half = floor(commits / 2) - col("commits_above")
    authors_needed = floor(commits_to_half / author_commits) + 1
    authors_below = contributors - authors_above - tier_size
    pairwise_diff_sum = F.sum(
        (author_commits * tier_size).cast("decimal(19,0)")
        * (authors_below - authors_above)
    ).cast("double")
    return tier_totals.groupBy("repo", "commits", "contributors").agg(
        (F.max(author_commits) / commits).alias("top_share"),
        F.min(
            when(authors_needed.between(1, tier_size), authors_above + authors_needed)
        ).alias("core_contributors"),
        (pairwise_diff_sum / (contributors.cast("double") * commits)).alias("gini"),
    )
