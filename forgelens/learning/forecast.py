"""Forecast weekly counts of new pull requests for all repositories at once."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    floor,
    isnotnull,
    lit,
    posexplode,
    when,
)

from forgelens.defaults import FORECAST_START
from forgelens.functions.dates import calendar_date
from forgelens.functions.measures import sum_or_zero
from forgelens.models.current import read_current
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.scratch import materialize

RECENT_WEEKS = 12

# Candidate half-lives, in weeks, evaluated by the backtest.
HALF_LIVES = (4, 8, 16, 32)


def _estimate_weekly_rate(origin_week: int, half_life: int) -> Column:
    """Estimate a repository's pull requests per week from the weeks before ``origin_week``.

    The aggregate averages the recent mean and an exponentially weighted mean over the repository's
    full history. Weeks without pull requests have no rows, so the weights are summed in closed
    form.
    """
    age = when(col("week") < origin_week, origin_week - 1 - col("week"))
    decay = 0.5 ** (1 / half_life)
    total_weight = (1 - F.pow(lit(decay), F.max(age) + 1)) / (1 - decay)
    ewma = F.sum(col("prs") * F.pow(lit(decay), age)) / total_weight
    recent_mean = sum_or_zero(when(age < RECENT_WEEKS, col("prs"))) / RECENT_WEEKS
    return (ewma + recent_mean) / 2


def _select_half_life(history: DataFrame, weeks: int) -> int:
    """Return the half-life with the lowest squared error in a backtest on the last ``weeks``."""
    actual_rate = sum_or_zero(when(col("week") >= -weeks, col("prs"))) / weeks
    residuals = history.groupBy("repo").agg(
        *(
            (_estimate_weekly_rate(-weeks, half_life) - actual_rate).alias(
                f"miss_{half_life}"
            )
            for half_life in HALF_LIVES
        )
    )
    squared_errors = residuals.agg(
        *(sum_or_zero(col(f"miss_{half_life}") ** 2) for half_life in HALF_LIVES)
    ).first()
    return min(zip(squared_errors, HALF_LIVES))[1]


def forecast_weekly_prs(
    spark: SparkSession, source: str, start: date = FORECAST_START, weeks: int = 8
) -> DataFrame:
    """Forecast new pull requests per repository and week, beginning on ``start`` (a Monday)."""
    weekly_counts = materialize(
        read_current(spark, source, PULL_REQUESTS, ["created_at"])
        .withColumn(
            "week", floor(datediff(calendar_date("created_at"), lit(start)) / 7)
        )
        .where(col("week") < weeks)
        .groupBy("repo", "week")
        .agg(count("*").alias("prs"))
    )
    half_life = _select_half_life(weekly_counts.where(col("week") < 0), weeks)
    actuals = [
        sum_or_zero(when(col("week") == week, col("prs"))) for week in range(weeks)
    ]
    return (
        weekly_counts.groupBy("repo")
        .agg(
            _estimate_weekly_rate(0, half_life).alias("rate"),
            array(*actuals).alias("actuals"),
        )
        .where(isnotnull("rate"))
        .select("repo", "rate", posexplode("actuals").alias("week", "actual_prs"))
        .select(
            "repo",
            date_add(lit(start), col("week") * 7).alias("date_week"),
            "actual_prs",
            F.round("rate", 6).alias("forecast_prs"),
        )
    )
