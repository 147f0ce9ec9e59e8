"""Build the four KPI tables from the marts.

KPIs are grouped by login and do not deduplicate fact rows: an item that was extracted twice is
double-counted in the sums, and a renamed account's activity appears under each of its logins.
``kpi_inflation_audit`` measures both effects, and ``refresh_deduplicated`` removes them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    try_divide,
)

from forgelens.functions.dates import hours_between, month_start, week_start
from forgelens.functions.measures import (
    is_open_non_draft,
    size_bucket_flags,
    staleness_band,
    round_two_decimals,
)
from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.scratch import SaveFn, materialize

# Maps each line total in the weekly KPIs to the fact column it sums.
_LINE_TOTALS = {
    "total_additions": "additions",
    "total_deletions": "deletions",
    "total_lines_touched": "total_changes",
    "total_net_lines": "net_changes",
}

# Maps each count column of a merged pull request to the alias of its monthly sum.
_COUNTER_TOTALS = {
    "comment_count": "num_comments",
    "review_comment_count": "num_review_comments",
    "commit_count": "num_commits",
}

# Fact columns selected for open pull requests.
_OPEN_PR_COLUMNS = """
    pr_id pr_number pr_title pr_state is_draft created_at updated_at author_id
    additions deletions total_changes
""".split()


def _line_total_aggs() -> list[Column]:
    return [F.sum(column).alias(alias) for alias, column in _LINE_TOTALS.items()]


def join_human_authors(facts: DataFrame, contributors: DataFrame) -> DataFrame:
    """Add ``author_login`` and ``user_type``, and drop rows authored by non-users.

    Facts with an unknown author are kept with nulls; the many rows with a null join key bypass the
    join. The dimension grows with the data, so it is only broadcast when Spark finds it small
    enough; otherwise a skewed author key is split across tasks.
    """
    authors = contributors.select("author_id", "author_login", "user_type")
    joined = lookup_join(facts.where(isnotnull("author_id")), authors, ["author_id"])
    human_authored = joined.where(~col("user_type").eqNullSafe("non-user"))
    return union_all([human_authored, facts.where(isnull("author_id"))])


def contributor_work(commits: DataFrame, contributors: DataFrame) -> DataFrame:
    """Aggregate commits and line changes by week authored and developer.

    Duplicates are pre-aggregated to one row per commit, from which both distinct counts are
    derived. Two ``count_distinct`` calls would make Spark shuffle every row three times.
    """
    per_commit = (
        join_human_authors(commits, contributors)
        .groupBy(
            week_start("commit_author_date").alias("date_week"),
            col("author_login").alias("active_developer"),
            "commit_sha",
            "commit_type",
        )
        .agg(
            count("*").alias("copies"),
            count("total_changes").alias("sized"),
            *_line_total_aggs(),
        )
    )

    def count_distinct_commits(commit_type: str) -> Column:
        return count_if(isnotnull("commit_sha") & (col("commit_type") == commit_type))

    avg_commit_size = try_divide(F.sum("total_lines_touched"), F.sum("sized"))
    return per_commit.groupBy("date_week", "active_developer").agg(
        F.sum("copies").alias("total_commits"),
        count_distinct_commits("local").alias("local_commits"),
        count_distinct_commits("web-based").alias("web_commits"),
        *(F.sum(column).alias(column) for column in _LINE_TOTALS),
        round_two_decimals(avg_commit_size).alias("avg_lines_per_commit"),
    )


def build_contributor_impact(
    pull_requests: DataFrame,
    contributors: DataFrame,
    split_by_size: bool = True,
    save: SaveFn = materialize,
) -> DataFrame:
    """Aggregate non-draft pull requests and their line changes by week created and developer.

    With ``split_by_size``, a developer has one row per distinct pull request size, and each size
    counts once towards ``overall_weekly_avg``. Otherwise there is one row per developer, and all
    their lines count. In both cases the weekly total is divided by that week's number of distinct
    non-null developers.
    """
    grain = ["date_week", "active_developer"] + (
        ["total_changes"] if split_by_size else []
    )
    impact = save(
        join_human_authors(pull_requests.where(~col("is_draft")), contributors)
        .withColumnRenamed("author_login", "active_developer")
        .withColumn("date_week", week_start("created_at"))
        .groupBy(*grain)
        .agg(
            count("*").alias("total_prs"),
            count_if("is_merged").alias("merged_prs"),
            *_line_total_aggs(),
            F.sum("changed_files").alias("total_changed_files"),
            round_two_decimals(avg("total_changes")).alias("avg_lines_per_pr"),
        )
    )
    # Aggregate and join back, because a window would shuffle each week's rows into a single task.
    total_lines = F.sum("total_changes" if split_by_size else "total_lines_touched")
    lines_per_developer = try_divide(total_lines, count_distinct("active_developer"))
    weekly_avgs = impact.groupBy("date_week").agg(
        round_two_decimals(lines_per_developer).alias("overall_weekly_avg")
    )
    return lookup_join(impact.drop("total_changes"), weekly_avgs, ["date_week"])


def build_pr_merge_times(
    pull_requests: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Compute hours to merge for merged non-draft pull requests, dropping identical duplicates."""
    merged = pull_requests.where(col("is_merged") & ~col("is_draft"))
    output_columns = ["author_login", "pr_id", *_COUNTER_TOTALS]
    return (
        join_human_authors(merged, contributors)
        .dropDuplicates([*output_columns, "created_at", "merged_at"])
        .select(
            month_start("created_at").alias("date_month"),
            *output_columns,
            hours_between("created_at", "merged_at").alias("time_to_merge_hours"),
        )
    )


def build_cycle_time_by_author(merge_times: DataFrame) -> DataFrame:
    """Aggregate time to merge, comments and commits by month opened and developer."""
    totals = merge_times.groupBy("date_month", "author_login").agg(
        avg("time_to_merge_hours").alias("hours"),
        count_distinct("pr_id").alias("num_prs"),
        *(F.sum(column).alias(alias) for column, alias in _COUNTER_TOTALS.items()),
    )
    total_comments = col("num_comments") + col("num_review_comments")
    return totals.select(
        "date_month",
        "author_login",
        col("hours").alias("avg_time_to_merge_hours"),
        (col("hours") / 24).alias("avg_time_to_merge_days"),
        "num_prs",
        "num_comments",
        "num_review_comments",
        total_comments.alias("num_all_comments"),
        "num_commits",
        try_divide(total_comments, "num_prs").alias("comments_per_pr"),
        try_divide("num_commits", "num_prs").alias("commits_per_pr"),
    )


def build_open_pr_staleness(
    pull_requests: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Return open non-draft pull requests with their week opened and staleness band.

    ``hours_last_update`` measures creation to last update, not last update to now, so an old pull
    request that was never updated is ``In Last Day``. For the actual idle time, see
    ``forgelens.analytics.pull_requests.open_pr_idle_time``.
    """
    open_prs = pull_requests.where(is_open_non_draft()).select(*_OPEN_PR_COLUMNS)
    return (
        join_human_authors(open_prs, contributors)
        .withColumn("week_opened", week_start("created_at"))
        .withColumn("hours_last_update", hours_between("created_at", "updated_at"))
        .withColumn("staleness", staleness_band(col("hours_last_update")))
    )


def wip_tracking(open_pull_requests: DataFrame) -> DataFrame:
    """Aggregate open pull requests and size buckets by week opened, developer and staleness."""
    avg_hours = avg("hours_last_update")
    sum_aliases = {
        "additions": "total_additions",
        "deletions": "total_deletions",
        "total_changes": "total_lines_changed",
    }
    return open_pull_requests.groupBy("week_opened", "author_login", "staleness").agg(
        count_distinct("pr_id").alias("num_prs"),
        avg_hours.alias("avg_hours_since_last_update"),
        (avg_hours / 24).alias("avg_days_since_last_update"),
        *(F.sum(column).alias(alias) for column, alias in sum_aliases.items()),
        *(
            round_two_decimals(avg(column)).alias(f"avg_{column}")
            for column in sum_aliases
        ),
        *(
            F.sum(flag).alias(name)
            for name, flag in size_bucket_flags("total_changes").items()
        ),
    )


Marts = Mapping[str, DataFrame]

KPI_BUILDERS: dict[str, Callable[[Marts, SaveFn], DataFrame]] = {
    "contributor_work": lambda marts, _save: contributor_work(
        marts["fact_commits"], marts["dim_contributors"]
    ),
    "contributor_impact": lambda marts, save: build_contributor_impact(
        marts["fact_pull_requests"], marts["dim_contributors"], save=save
    ),
    "cycle_time_by_author": lambda marts, _save: build_cycle_time_by_author(
        build_pr_merge_times(marts["fact_pull_requests"], marts["dim_contributors"])
    ),
    "wip_tracking": lambda marts, _save: wip_tracking(
        build_open_pr_staleness(marts["fact_pull_requests"], marts["dim_contributors"])
    ),
}
