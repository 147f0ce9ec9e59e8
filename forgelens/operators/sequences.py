"""Ordered computations over groups that are too large for a single task.

A plain window shuffles an entire group to one task. These operators split each group into blocks
of bounded size, process the blocks in parallel, and run the group-level window over only one
summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from forgelens.functions.dates import epoch_hour, week_start
from forgelens.functions.measures import indicator
from forgelens.operators.relational import lookup_join


def block_index(column: str) -> Column:
    """Return the index of the block of 65,536 consecutive integers that contains each value."""
    return shiftright(column, 16)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the sum of ``value_column`` over all preceding rows in the group.

    Rows are ordered by ``levels``, from coarse to fine with nulls last, for example by week and
    then by time. Keys and levels together must be unique. Each window partition is bounded by the
    cardinality of one level within its parent level. ``df`` is scanned once per level.
    """
    *block_levels, finest_level = levels
    preceding_window = (
        Window.partitionBy(*keys, *block_levels)
        .orderBy(asc_nulls_last(finest_level))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = df.withColumn(
        output_column, coalesce(F.sum(value_column).over(preceding_window), lit(0))
    )
    if not block_levels:
        return local_sums
    block_totals = df.groupBy(*keys, *block_levels).agg(
        F.sum(value_column).alias(value_column)
    )
    offsets = with_exclusive_prefix_sum(
        block_totals, keys, block_levels, value_column, output_column
    ).select(*keys, *block_levels, col(output_column).alias("_offset"))
    return (
        lookup_join(local_sums, offsets, [*keys, *block_levels])
        .withColumn(output_column, col(output_column) + col("_offset"))
        .drop("_offset")
    )


def with_mean_rank(
    df: DataFrame, keys: Sequence[str], rank_columns: Mapping[str, str]
) -> DataFrame:
    """Add 1-based ranks of integer columns within each group. Ties get their mean rank.

    ``rank_columns`` maps each input column to the name of its rank column.
    """
    ranked_df = df
    for column, rank_column in rank_columns.items():
        histogram = df.groupBy(
            *keys, block_index(column).alias("_block"), column
        ).count()
        ranks = with_exclusive_prefix_sum(
            histogram, keys, ["_block", column], "count", "_below"
        ).select(
            *keys, column, (col("_below") + (col("count") + 1) / 2).alias(rank_column)
        )
        ranked_df = lookup_join(ranked_df, ranks, [*keys, column])
    return ranked_df


def find_missing_ranges(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Find the gaps, ``first_missing`` to ``last_missing``, between 1 and each group's maximum.

    ``df`` is scanned twice, and should be deduplicated to keep blocks small.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(column)
    numbers_df = df.where(col(column) > 0).select(
        *keys, column, block_index(column).alias("_block")
    )
    within_blocks = numbers_df.withColumn("_previous", lag(column).over(block_window))
    across_blocks = (
        numbers_df.groupBy(*keys, "_block")
        .agg(F.min(column).alias(column), F.max(column).alias("_last"))
        .withColumn(
            "_previous",
            lag("_last", 1, 0).over(Window.partitionBy(*keys).orderBy("_block")),
        )
        .drop("_last")
    )
    return (
        within_blocks.unionByName(across_blocks)
        .where(col(column) - col("_previous") > 1)
        .select(
            *keys,
            (col("_previous") + 1).alias("first_missing"),
            (col(column) - 1).alias("last_missing"),
        )
    )


def build_state_versions(
    df: DataFrame, key: str, time_column: str, state_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive observations with equal ``state_columns`` into SCD Type 2 versions.

    ``key`` and ``time_column`` must be non-null and unique together. The result has the key, a
    1-based ``version``, the state columns, ``valid_from`` and ``valid_to``, which is null for the
    current version. Rows are processed in weekly blocks. ``df`` is scanned twice.
    """
    week_window = Window.partitionBy(key, "_week").orderBy(time_column)
    candidates = (
        df.select(
            key,
            time_column,
            struct(*state_columns).alias("_state"),
            week_start(time_column).alias("_week"),
        )
        .withColumn("_previous", lag("_state").over(week_window))
        .where(~col("_state").eqNullSafe(col("_previous")))
        .withColumn("_is_change", col("_previous").isNotNull())
    )
    version_starts = lookup_join(
        candidates, _get_week_boundaries(candidates, key, time_column), [key, "_week"]
    ).where(col("_is_change") | col("_opens_version"))
    return version_starts.select(
        key,
        (col("_versions_before") + row_number().over(week_window))
        .cast("int")
        .alias("version"),
        "_state.*",
        col(time_column).alias("valid_from"),
        coalesce(lead(time_column).over(week_window), "_next_start").alias("valid_to"),
    )


def _get_week_boundaries(
    candidates: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Return the version boundaries for each key and week.

    Each row has whether the week's first observation starts a version, the number of versions
    started in earlier weeks, and the start time of the first version in a later week.
    """
    weeks = candidates.groupBy(key, "_week").agg(
        F.min(time_column).alias("first_time"),
        min_by("_state", time_column).alias("first_state"),
        max_by("_state", time_column).alias("last_state"),
        count_if("_is_change").alias("changes"),
        F.min(when(col("_is_change"), col(time_column))).alias("first_change"),
    )
    asc_window = Window.partitionBy(key).orderBy("_week")
    desc_window = Window.partitionBy(key).orderBy(desc("_week"))
    earlier_weeks, later_weeks = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    opens_version = col("_opens_version")
    version_count = col("changes") + indicator(opens_version)
    first_start = when(opens_version, col("first_time")).otherwise(col("first_change"))
    return weeks.withColumn(
        "_opens_version",
        ~col("first_state").eqNullSafe(lag("last_state").over(asc_window)),
    ).select(
        key,
        "_week",
        opens_version,
        coalesce(F.sum(version_count).over(earlier_weeks), lit(0)).alias(
            "_versions_before"
        ),
        F.min(first_start).over(later_weeks).alias("_next_start"),
    )


def merge_sessions(
    sessions: DataFrame, key: str, size: str, gap_hours: int
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_hours`` apart, summing ``size``.

    A session spans ``session_start`` to ``session_end``; a single event is a zero-length session.
    Sessions that start in the same ``gap_hours`` time bucket always merge, so they are
    pre-aggregated and the window processes at most one row per bucket, even for hot keys.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(size).alias(size),
    )
    time_bucket = floor(epoch_hour("session_start") / gap_hours).alias("_slot")
    key_window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + expr(
        f"INTERVAL {gap_hours} HOURS"
    )
    return (
        sessions.groupBy(key, time_bucket)
        .agg(*session_aggs)
        .withColumn("_breaks", indicator(is_new_session))
        .withColumn("_session", F.sum("_breaks").over(key_window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
