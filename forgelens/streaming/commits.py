"""Streaming jobs that build facts, daily totals and work sessions from raw commits."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from forgelens.functions.dates import calendar_date
from forgelens.functions.measures import indicator
from forgelens.models import marts
from forgelens.models.staging import stage_raw
from forgelens.operators.merging import (
    insert_new,
    merge_into,
    read_merged,
    read_totals,
    update_totals,
    read_pending_changes,
)
from forgelens.operators.sequences import merge_sessions
from forgelens.sources.entities import COMMITS
from forgelens.sources.inputs import stream_input
from forgelens.sources.tables import (
    ProgressMarker,
    Warehouse,
    partition_by_id_block,
    partition_by_month,
)
from forgelens.streaming.runner import TriggerConfig, run_stream

LATE_THRESHOLD = timedelta(hours=168)
SESSION_GAP_HOURS = 2

_ARRIVAL_KEY = ("repo", "commit_sha", "committer_date")


def _read_commit_stream(
    spark: SparkSession, source: str, pace: TriggerConfig, *fields: str
) -> DataFrame:
    raw_df = stream_input(spark, source, COMMITS.raw_table, pace.files_per_batch)
    return stage_raw(raw_df, COMMITS, fields)


def stream_fact_commits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming commits to the fact table, skipping unchanged re-extractions."""
    warehouse = Warehouse(spark, output)
    table = warehouse.table(
        "live_fact_commits", partition_by_month("commit_author_date")
    )
    staged_df = _read_commit_stream(
        spark, source, pace, *marts.FACT_SPECS[COMMITS].fields
    )
    facts_df = marts.fact_commits(staged_df).where(isnotnull("commit_sha"))
    run_stream(
        facts_df, warehouse, "stream_fact_commits", partial(insert_new, table), pace
    )
    return table.read()


def _deduplicate_arrivals(commits: DataFrame) -> DataFrame:
    return commits.groupBy(*_ARRIVAL_KEY).agg(
        F.max("total_changes").alias("total_changes"),
        F.min("_extracted_at").alias("_extracted_at"),
    )


def _daily_contribution(commits: DataFrame) -> DataFrame:
    extraction_delay = col("_extracted_at") - col("committer_date")
    return commits.select(
        "repo",
        calendar_date("committer_date").alias("commit_day"),
        lit(1).alias("commits"),
        col("total_changes").alias("lines_touched"),
        indicator(extraction_delay > lit(LATE_THRESHOLD)).alias("late_commits"),
    )


def stream_daily_commits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain deduplicated daily commit totals per repository, including late-arriving commits.

    A commit's size is the maximum across its duplicates. It counts as late if its earliest
    extraction was more than a week after it was committed.
    """
    warehouse = Warehouse(spark, output)
    commits_table = warehouse.table(
        "live_commit_arrivals", partition_by_month("committer_date")
    )
    daily_table = warehouse.table(
        "live_daily_commits", partition_by_month("commit_day")
    )

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        merge_into(
            commits_table,
            _deduplicate_arrivals(batch_df),
            _ARRIVAL_KEY,
            _deduplicate_arrivals,
            mark,
        )
        update_totals(
            daily_table, commits_table, _daily_contribution, ["repo", "commit_day"]
        )

    stream_df = _read_commit_stream(
        spark, source, pace, "commit_sha", "committer_date", "total_changes"
    )
    valid_df = stream_df.dropna(subset=["commit_sha", "committer_date"])
    run_stream(valid_df, warehouse, "stream_daily_commits", process_batch, pace)
    return read_totals(daily_table)


def stream_commit_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each author's commits, allowing a gap of at most two hours within a session.

    Each new commit becomes a single-commit session and is merged with the stored sessions, so a
    late-arriving commit can extend a session or merge two without rereading their commits.
    """
    warehouse = Warehouse(spark, output)
    commits_table = warehouse.table(
        "live_session_commits", partition_by_month("commit_author_date")
    )
    sessions_table = warehouse.table(
        "live_commit_sessions", partition_by_id_block("author_id")
    )
    merge_fn = partial(
        merge_sessions, key="author_id", size="commits", gap_hours=SESSION_GAP_HOURS
    )

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        insert_new(commits_table, batch_df, mark)
        new_commits_df, _, next_mark = read_pending_changes(
            commits_table, sessions_table
        )
        new_sessions_df = new_commits_df.select(
            "author_id",
            col("commit_author_date").alias("session_start"),
            col("commit_author_date").alias("session_end"),
            lit(1).alias("commits"),
        )
        merge_into(
            sessions_table,
            merge_fn(new_sessions_df),
            ["author_id"],
            merge_fn,
            next_mark,
        )

    fields = ("author_id", "commit_sha", "commit_author_date")
    stream_df = (
        _read_commit_stream(spark, source, pace, *fields).select(*fields).dropna()
    )
    run_stream(stream_df, warehouse, "stream_commit_sessions", process_batch, pace)
    return read_merged(sessions_table)
