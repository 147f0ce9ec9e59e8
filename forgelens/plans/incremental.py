"""Update tables incrementally, one load window at a time, instead of rebuilding them.

A load window is a range of load timestamps. Each window is read separately and merged into the
table, which records the window's raw row count. When rerun with the same ``output``, a job recounts
each window using only the load timestamps and merges the windows that have grown, so late-arriving
rows and rows with a null timestamp are not lost. Add a boundary periodically to keep the last,
open-ended window small.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from forgelens.defaults import LOAD_BOUNDARIES
from forgelens.functions.dates import timestamp_ntz_lit, week_start
from forgelens.functions.measures import lines_changed, indicator
from forgelens.models import marts
from forgelens.models.current import version_time_columns, get_latest_versions
from forgelens.models.staging import stage_raw
from forgelens.operators.merging import (
    merge_into,
    read_merged,
    read_totals,
    update_totals,
)
from forgelens.operators.relational import keep_greatest, union_all
from forgelens.sources.entities import COMMITS, ENTITIES, PULL_REQUESTS, Entity
from forgelens.sources.inputs import read_raw
from forgelens.sources.tables import (
    ProgressMarker,
    Table,
    Warehouse,
    partition_by_id_block,
    partition_by_month,
)

# Document fields passed through unchanged to the current pull requests table.
_PULL_REQUEST_FIELDS = """
    pr_number pr_title pr_state is_draft is_merged author_id
    created_at updated_at closed_at merged_at comment_count
""".split()


@dataclass(frozen=True)
class LoadWindow:
    """A load time range ``[start, end)``. The first window also includes null load timestamps."""

    number: int
    start: datetime | None
    end: datetime | None

    def holds_row(self) -> Column:
        """Return a predicate for the raw rows in this window. Other rows are never parsed."""
        loaded_at = col("_extracted_at")
        predicate = lit(True)
        if self.start:
            predicate &= loaded_at >= timestamp_ntz_lit(self.start)
        if self.end:
            predicate &= (loaded_at < timestamp_ntz_lit(self.end)) | loaded_at.isNull()
        return predicate


def _iter_load_windows(
    boundaries: Sequence[datetime], *raw_dfs: DataFrame
) -> Iterator[tuple[LoadWindow, ProgressMarker]]:
    """Yield each load window with a progress marker for its current raw row count."""
    intervals = pairwise([None, *sorted(boundaries), None])
    loads = [
        LoadWindow(number, start, end)
        for number, (start, end) in enumerate(intervals, start=1)
    ]
    row_counts = (
        union_all(raw_dfs).agg(*(count_if(load.holds_row()) for load in loads)).first()
    )
    for load, row_count in zip(loads, row_counts):
        name = f"load {load.number}: {load.start or 'beginning'} to {load.end or 'now'}"
        yield load, ProgressMarker(name, row_count)


def _stored_order_columns(entity: Entity) -> list[str]:
    """Return the ordering columns used to choose between a stored and an incoming version.

    Versions from different load windows have different load timestamps, so the document text,
    the usual tiebreaker, need not be stored. A tie means the same window is being merged again,
    and the later merge wins because it has seen at least as many of the window's rows.
    """
    return [*version_time_columns(entity), "_merge"]


def _get_latest_in_load(
    raw_df: DataFrame,
    load: LoadWindow,
    entity: Entity,
    fields: Sequence[str],
    table: Table,
) -> DataFrame:
    latest_df = get_latest_versions(raw_df.where(load.holds_row()), entity, fields)
    return latest_df.withColumn("_merge", lit(table.version))


def upsert_pull_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert the latest version of each pull request, keeping one row per ``pr_id``.

    A late-arriving older version never overwrites a newer one. ``first_load`` and ``last_load``
    number the load windows in which the pull request first appeared and had its latest version.
    """
    table = Warehouse(spark, output).table(
        "current_pull_requests", partition_by_id_block("pr_id")
    )
    raw_df = read_raw(spark, source, PULL_REQUESTS)
    fields = [*_PULL_REQUEST_FIELDS, "additions", "deletions"]

    def deduplicate(df: DataFrame) -> DataFrame:
        order_columns = _stored_order_columns(PULL_REQUESTS)
        return keep_greatest(
            df, ["pr_id"], order_columns, first_load=F.min("first_load")
        )

    for load, marker in _iter_load_windows(boundaries, raw_df):
        if not table.includes(marker):
            updates = _get_latest_in_load(
                raw_df, load, PULL_REQUESTS, fields, table
            ).withColumns(
                {"first_load": lit(load.number), "last_load": lit(load.number)}
            )
            merge_into(table, updates, ["pr_id"], deduplicate, marker)
    total_changes = lines_changed().alias("total_changes")
    return read_merged(table).select(
        "pr_id", "repo", *_PULL_REQUEST_FIELDS, total_changes, "first_load", "last_load"
    )


def incremental_dim_contributors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Merge each load window's activity milestones into a dimension with one row per account."""
    table = Warehouse(spark, output).table(
        "dim_accounts", partition_by_id_block("author_id")
    )
    raw_dfs = {entity: read_raw(spark, source, entity) for entity in ENTITIES}
    for load, marker in _iter_load_windows(boundaries, *raw_dfs.values()):
        staged_dfs = {
            entity: stage_raw(raw_dfs[entity].where(load.holds_row()), entity, fields)
            for entity, fields in marts.ACTIVITY_FIELDS.items()
        }
        merge_into(
            table,
            marts.build_dim_accounts(staged_dfs),
            ["author_id"],
            marts.combine_accounts,
            marker,
        )
    return read_merged(table).drop("_extracted_at")


def _weekly_contribution(commits: DataFrame) -> DataFrame:
    return commits.select(
        week_start("commit_author_date").alias("date_week"),
        col("github_author_id").alias("author_id"),
        lit(1).alias("total_commits"),
        indicator(marts.is_local_commit()).alias("local_commits"),
        indicator(~marts.is_local_commit()).alias("web_commits"),
        col("additions").alias("total_additions"),
        col("deletions").alias("total_deletions"),
        col("total_changes").alias("total_lines_touched"),
    )


def incremental_contributor_work(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Maintain weekly commit totals per account, updating past weeks for late or corrected commits.

    Each commit is counted once. When a newer version moves it to another week or account, its
    previous contribution is retracted. Only the weeks whose totals change are updated.
    """
    warehouse = Warehouse(spark, output)
    commits_table = warehouse.table(
        "current_commits", partition_by_month("commit_author_date")
    )
    weekly_table = warehouse.table(
        "weekly_account_work", partition_by_month("date_week")
    )
    raw_df = read_raw(spark, source, COMMITS)

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_greatest(df, ["commit_sha"], _stored_order_columns(COMMITS))

    for load, marker in _iter_load_windows(boundaries, raw_df):
        if not commits_table.includes(marker):
            updates = _get_latest_in_load(
                raw_df, load, COMMITS, marts.FACT_SPECS[COMMITS].fields, commits_table
            )
            merge_into(
                commits_table,
                updates,
                ["commit_sha"],
                deduplicate,
                marker,
                rows_can_move=True,
            )
        update_totals(
            weekly_table,
            commits_table,
            _weekly_contribution,
            ["date_week", "author_id"],
        )
    return read_totals(weekly_table)
