"""Size, staleness and rounding definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Staleness buckets with their exclusive upper bounds in hours, followed by the catch-all bucket.
STALENESS_BUCKETS = (("In Last Day", 24), ("In Last Week", 168), ("In Last Month", 720))
STALEST_BUCKET = "Over Month"

# Inclusive range of lines changed for a medium pull request.
MEDIUM_SIZE_RANGE = (50, 200)
SIZE_BUCKETS = ("small", "medium", "large")


def lines_changed() -> Column:
    """Return ``additions`` plus ``deletions``, cast to long to avoid overflow."""
    return col("additions").cast("long") + col("deletions")


def net_lines() -> Column:
    """Return ``additions`` minus ``deletions``, cast to long to avoid overflow."""
    return col("additions").cast("long") - col("deletions")


def is_open_non_draft() -> Column:
    """Return whether a pull request is open and ``is_draft`` is false (not null)."""
    return (col("pr_state") == "open") & ~col("is_draft")


def is_human_authored() -> Column:
    """Return whether a record has an ``author_id`` and author type ``User``. Never null."""
    return col("author_id").isNotNull() & col("author_type").eqNullSafe("User")


def is_merge_commit() -> Column:
    """Return whether a commit has two or more parents. Never null."""
    return coalesce(col("parent_count") >= 2, lit(False))


def staleness_band(hours: Column) -> Column:
    """Map hours to a staleness bucket; null maps to ``STALEST_BUCKET``."""
    cases = [
        when(hours < upper_bound, bucket) for bucket, upper_bound in STALENESS_BUCKETS
    ]
    return coalesce(*cases, lit(STALEST_BUCKET))


def size_band(lines: Column) -> Column:
    """Map lines changed to ``small``, ``medium`` or ``large``; null maps to ``unknown``."""
    low, high = MEDIUM_SIZE_RANGE
    return (
        when(lines < low, "small")
        .when(lines <= high, "medium")
        .when(lines > high, "large")
        .otherwise("unknown")
    )


def size_bucket_flags(lines: str) -> dict[str, Column]:
    """Return 0/1 flags ``small_prs``, ``medium_prs`` and ``large_prs``, to sum into counts."""
    bucket = size_band(col(lines))
    return {f"{name}_prs": indicator(bucket == name) for name in SIZE_BUCKETS}


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals: scale by 100, round half away from zero and scale back.

    Spark's ``round(x, 2)`` uses the double's decimal string representation instead, so it rounds
    41/40, which is stored as slightly less than 1.025, to 1.03.
    """
    return F.round(value * 100) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
