"""Pull request flow metrics: idle time, cycle time, merge outcomes and concurrency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile,
    product,
    stddev_pop,
    try_divide,
    when,
)

from forgelens.defaults import AS_OF
from forgelens.functions.dates import (
    hours_between,
    timestamp_ntz_lit,
    month_start,
    week_start,
)
from forgelens.functions.measures import (
    is_open_non_draft,
    lines_changed,
    indicator,
    size_band,
    staleness_band,
)
from forgelens.models.current import get_observation_end_times, read_current
from forgelens.operators.relational import lookup_join
from forgelens.operators.sequences import (
    block_index,
    with_mean_rank,
    with_exclusive_prefix_sum,
)
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.scratch import materialize

PERCENTILES = (50, 75, 90)


def open_pr_idle_time(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank each repository's open pull requests by the time since their last update."""
    fields = ["pr_state", "is_draft", "author_login", "created_at"]
    open_prs = materialize(
        read_current(spark, source, PULL_REQUESTS, fields)
        .where(is_open_non_draft())
        .select(
            "pr_id",
            "repo",
            "author_login",
            hours_between("updated_at", timestamp_ntz_lit(as_of)).alias("idle_hours"),
            hours_between("created_at", timestamp_ntz_lit(as_of)).alias("age_hours"),
        )
    )
    # A bulk edit can give any number of PRs the same idle hours, so also bucket by id to avoid skew.
    keyed_prs = open_prs.withColumns(
        {"recency": -col("idle_hours"), "id_block": block_index("pr_id"), "one": lit(1)}
    )
    ranked = with_exclusive_prefix_sum(
        keyed_prs, ["repo"], ["recency", "id_block", "pr_id"], "one", "ahead"
    )
    return ranked.select(
        *open_prs.columns,
        staleness_band(col("idle_hours")).alias("staleness"),
        (col("ahead") + 1).alias("idle_rank"),
    )


def _safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (``corr`` would fail)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(both_vary, F.round(coefficient, 9))


def pr_size_staleness_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the size of open, human-authored PRs with the hours from creation to last update.

    Returns one row per repository, plus an overall row with a null ``repo``.
    """
    fields = [
        "pr_state",
        "is_draft",
        "author_type",
        "created_at",
        "additions",
        "deletions",
    ]
    observations = materialize(
        read_current(spark, source, PULL_REQUESTS, fields)
        .where(is_open_non_draft() & (col("author_type") == "User"))
        .select(
            "repo",
            lines_changed().alias("size"),
            hours_between("created_at", "updated_at").alias("hours"),
        )
        .dropna()
    ).withColumn("repo", explode(array("repo", lit(None))))
    ranked = with_mean_rank(
        observations, ["repo"], {"size": "size_rank", "hours": "hours_rank"}
    )
    return ranked.groupBy("repo").agg(
        count("*").alias("num_prs"),
        _safe_corr("size", "hours").alias("pearson"),
        _safe_corr("size_rank", "hours_rank").alias("spearman"),
    )


def cycle_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Report exact time-to-merge percentiles for human-authored PRs by month and size band.

    Percentiles are computed from a histogram of whole hours, whose size depends on the date range
    rather than the number of pull requests.
    """
    fields = "is_merged is_draft author_type created_at merged_at additions deletions".split()
    histogram = (
        read_current(spark, source, PULL_REQUESTS, fields)
        .where(col("is_merged") & ~col("is_draft") & (col("author_type") == "User"))
        .dropna(subset=["created_at", "merged_at"])
        .groupBy(
            month_start("created_at").alias("date_month"),
            size_band(lines_changed()).alias("size_band"),
            hours_between("created_at", "merged_at").alias("hours"),
        )
        .count()
    )
    percentiles = percentile("hours", [p / 100 for p in PERCENTILES], col("count"))
    return histogram.groupBy("date_month", "size_band").agg(
        F.sum("count").alias("num_prs"),
        *(
            percentiles[index].alias(f"p{p}_hours")
            for index, p in enumerate(PERCENTILES)
        ),
    )


def merge_outlook_by_age(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the share of pull requests merged, abandoned and still open at each age, by size.

    Cycle time covers only merged pull requests, so it is biased low for teams with a large backlog.
    This uses the Aalen-Johansen estimator, with open pull requests right-censored at the earlier of
    ``as_of`` and their repository's last load. Returns one row per size band and age in days at
    which a pull request was closed or censored.
    """
    fields = [
        "is_draft",
        "is_merged",
        "created_at",
        "closed_at",
        "additions",
        "deletions",
    ]
    is_closed = col("closed_at") <= timestamp_ntz_lit(as_of)
    last_seen_at = when(is_closed, col("closed_at")).otherwise(col("observed_until"))
    observed_hours = hours_between("created_at", last_seen_at)
    pull_requests = read_current(spark, source, PULL_REQUESTS, fields)
    counts_by_age = (
        lookup_join(
            pull_requests, get_observation_end_times(spark, source, as_of), ["repo"]
        )
        .where(~col("is_draft") & (observed_hours >= 0))
        .groupBy(
            size_band(lines_changed()).alias("size_band"),
            floor(observed_hours / 24).alias("age_days"),
        )
        .agg(
            count("*").alias("last_seen"),
            count_if(is_closed & col("is_merged")).alias("merged"),
            count_if(is_closed & ~col("is_merged").eqNullSafe(True)).alias("abandoned"),
        )
    )
    band_window = Window.partitionBy("size_band")
    at_risk = col("at_risk")
    cumulative_window = band_window.orderBy("age_days")
    conditional_survival = 1 - (col("merged") + col("abandoned")) / at_risk
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("last_seen").over(band_window.orderBy(desc("age_days")))
        )
        .withColumn("open_share", product(conditional_survival).over(cumulative_window))
        .withColumn(
            "weight", lag("open_share", 1, 1.0).over(cumulative_window) / at_risk
        )
        .select(
            "size_band",
            "age_days",
            at_risk,
            F.sum(col("merged") * col("weight"))
            .over(cumulative_window)
            .alias("merged_share"),
            F.sum(col("abandoned") * col("weight"))
            .over(cumulative_window)
            .alias("abandoned_share"),
            "open_share",
        )
    )


def _count_concurrent_prs(
    pull_requests: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Count the pull requests already open for each ``key`` at each ``created_at``.

    Uses a running sum over open and close events to avoid a self-join.
    """
    has_duration = isnull("closed_at") | (col("closed_at") > col("created_at"))
    keyed_prs = pull_requests.where(isnotnull(key))
    open_events = keyed_prs.select(key, "created_at", indicator(has_duration), lit(0))
    close_events = keyed_prs.where(has_duration).select(
        key, "closed_at", lit(0), lit(1)
    )
    deltas = (
        open_events.union(close_events)
        .toDF(key, "time", "opened", "closed")
        .where(isnotnull("time"))
        .groupBy(key, week_start("time").alias("week"), "time")
        .agg(
            F.sum("closed").alias("closed"),
            (F.sum("opened") - F.sum("closed")).alias("change"),
        )
    )
    return with_exclusive_prefix_sum(
        deltas, [key], ["week", "time"], "change", "open_before"
    ).select(
        key,
        col("time").alias("created_at"),
        (col("open_before") - col("closed")).alias(output_col),
    )


def concurrent_open_prs(spark: SparkSession, source: str) -> DataFrame:
    """For each pull request, count the others its author and repository had open at its creation."""
    pull_requests = materialize(
        read_current(
            spark, source, PULL_REQUESTS, ["author_id", "created_at", "closed_at"]
        )
        .where(isnotnull("created_at"))
        .select("pr_id", "repo", "author_id", "created_at", "closed_at")
    )
    result = pull_requests
    for key, output_col in (
        ("author_id", "author_open_prs"),
        ("repo", "repo_open_prs"),
    ):
        result = lookup_join(
            result,
            _count_concurrent_prs(pull_requests, key, output_col),
            [key, "created_at"],
        )
    return result.drop("created_at", "closed_at")
