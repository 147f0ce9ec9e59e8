"""Approximate metrics from bounded-size sketches, for queries too expensive to answer exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    when,
)

from forgelens.functions.dates import calendar_date
from forgelens.functions.measures import is_human_authored
from forgelens.models.current import human_activity
from forgelens.models.marts import FACT_SPECS, LINE_COUNT_COLUMNS
from forgelens.models.staging import stage_raw
from forgelens.operators.relational import union_all
from forgelens.operators.similarity import find_similar_sets
from forgelens.plans.relations import read_fact, read_staged
from forgelens.sources.entities import COMMITS, ENTITIES
from forgelens.sources.inputs import read_raw
from forgelens.sources.tables import Warehouse

# 2^14 registers: 16 KB per day at most, and a standard error of 0.8%.
SKETCH_PRECISION = 14
ACTIVITY_WINDOW_DAYS = (1, 7, 28)

PERMILLES = (500, 900, 990, 999)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_active_contributors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active contributors over trailing windows for each day with a sketch."""

    def estimate_for_window(days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("days_ago") < days, col("accounts")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    day_offsets = sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS) - 1))
    return (
        daily_sketches.withColumn("days_ago", explode(day_offsets))
        .withColumn("activity_day", date_add("activity_day", col("days_ago")))
        .join(daily_sketches.select("activity_day"), "activity_day", "left_semi")
        .groupBy("activity_day")
        .agg(*(estimate_for_window(days) for days in ACTIVITY_WINDOW_DAYS))
    )


def approx_active_contributors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and 28-day active contributors from one stored sketch per day.

    HyperLogLog sketches ignore duplicates, so the input does not need to be deduplicated.
    """
    fields = dict.fromkeys(ENTITIES, ("author_id", "author_type", "activity_at"))
    sketches = (
        human_activity(union_all(read_staged(spark, source, fields).values()))
        .groupBy(calendar_date("activity_at").alias("activity_day"))
        .agg(hll_sketch_agg("author_id", SKETCH_PRECISION).alias("accounts"))
    )
    return estimate_active_contributors(
        Warehouse(spark, output).publish("daily_active_sketches", sketches)
    )


def approx_change_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate line count quantiles for both fact tables, to help set range check thresholds."""
    percentages = [permille / 1000 for permille in PERMILLES]

    def profile_column(column: str) -> Column:
        quantiles = percentile_approx(
            col(column).cast("long"), percentages, QUANTILE_ACCURACY
        )
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            quantiles.alias("quantiles"),
        )

    profiles = union_all(
        read_fact(spark, source, entity)
        .agg(
            array(*(profile_column(column) for column in LINE_COUNT_COLUMNS)).alias(
                "columns"
            )
        )
        .select(lit(spec.table).alias("model"), inline("columns"))
        for entity, spec in FACT_SPECS.items()
    )
    exploded_quantiles = explode(map_from_arrays(lit(list(PERMILLES)), "quantiles"))
    return profiles.select(
        "*", exploded_quantiles.alias("permille", "line_count")
    ).select("model", "column_name", "permille", "value_count", "line_count")


def approx_repo_overlap(
    spark: SparkSession, source: str, threshold: float = 0.2, complete_from: float = 0.3
) -> DataFrame:
    """Find pairs of repositories with similar sets of human commit authors.

    All pairs with similarity of at least ``complete_from`` are returned; pairs between
    ``threshold`` and ``complete_from`` are best effort. Full recall at 0.2 would pair up all
    three-author repositories that share just one prolific account.
    """
    authors = stage_raw(
        read_raw(spark, source, COMMITS), COMMITS, ["author_id", "author_type"]
    )
    human_authors = authors.where(is_human_authored())
    pairs = find_similar_sets(
        human_authors, "repo", "author_id", threshold, complete_from
    )
    return pairs.toDF("repo_a", "repo_b", "similarity")
