"""Streaming jobs that maintain the current state of issues, work in progress and contributors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forgelens.functions.dates import hours_between
from forgelens.functions.measures import (
    is_open_non_draft,
    lines_changed,
    size_bucket_flags,
    staleness_band,
)
from forgelens.models import marts
from forgelens.models.current import parse_versions, version_order_columns
from forgelens.models.staging import stage_raw
from forgelens.operators.merging import (
    merge_into,
    read_merged,
    read_totals,
    update_totals,
)
from forgelens.operators.relational import keep_greatest
from forgelens.sources.entities import ISSUES, PULL_REQUESTS
from forgelens.sources.inputs import stream_input
from forgelens.sources.tables import ProgressMarker, Warehouse, partition_by_id_block
from forgelens.streaming.runner import TriggerConfig, run_stream

# JSON document fields included in the current issues table.
_ISSUE_FIELDS = """
    issue_number issue_title issue_state state_reason author_id assignee_login
    created_at updated_at closed_at comment_count
""".split()


def _get_latest_issues(issues: DataFrame) -> DataFrame:
    return keep_greatest(
        issues, ["issue_id"], version_order_columns(ISSUES), copies=F.sum("copies")
    )


def stream_upsert_issues(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest version of each issue, with a count of the records received for it.

    The stored row retains its JSON document to break ties with records in later batches.
    """
    warehouse = Warehouse(spark, output)
    table = warehouse.table("live_issues", partition_by_id_block("issue_id"))

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        merge_into(
            table, _get_latest_issues(batch_df), ["issue_id"], _get_latest_issues, mark
        )

    raw_df = stream_input(spark, source, ISSUES.raw_table, pace.files_per_batch)
    stream_df = parse_versions(raw_df, ISSUES, _ISSUE_FIELDS).withColumn(
        "copies", lit(1)
    )
    run_stream(stream_df, warehouse, "stream_upsert_issues", process_batch, pace)
    return read_merged(table).select(
        "issue_id", "repo", *_ISSUE_FIELDS, "_extracted_at", "copies"
    )


def newest_pull_requests(pull_requests: DataFrame) -> DataFrame:
    """Return the latest version of each pull request, retaining its document as a tiebreaker."""
    return keep_greatest(pull_requests, ["pr_id"], version_order_columns(PULL_REQUESTS))


def _open_work_contribution(pull_requests: DataFrame) -> DataFrame:
    return (
        pull_requests.where(is_open_non_draft())
        .select(
            "repo",
            staleness_band(hours_between("created_at", "updated_at")).alias(
                "staleness"
            ),
            lit(1).alias("num_prs"),
            lines_changed().alias("total_lines_changed"),
        )
        .withColumns(size_bucket_flags("total_lines_changed"))
    )


def stream_wip_tracking(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain WIP totals per repository and staleness band, retracting closed pull requests."""
    warehouse = Warehouse(spark, output)
    pr_table = warehouse.table("live_pull_requests", partition_by_id_block("pr_id"))
    wip_table = warehouse.table("live_wip_tracking")

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        updates_df = newest_pull_requests(batch_df)
        merge_into(pr_table, updates_df, ["pr_id"], newest_pull_requests, mark)
        update_totals(
            wip_table, pr_table, _open_work_contribution, ["repo", "staleness"]
        )

    raw_df = stream_input(spark, source, PULL_REQUESTS.raw_table, pace.files_per_batch)
    fields = ["pr_state", "is_draft", "created_at", "additions", "deletions"]
    stream_df = parse_versions(raw_df, PULL_REQUESTS, fields)
    run_stream(stream_df, warehouse, "stream_wip_tracking", process_batch, pace)
    return read_totals(wip_table)


def stream_dim_contributors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the contributor dimension from incoming pull requests, issues and commits."""
    warehouse = Warehouse(spark, output)
    table = warehouse.table("live_dim_contributors", partition_by_id_block("author_id"))

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        updates_df = marts.combine_identities(batch_df)
        merge_into(table, updates_df, ["author_id"], marts.combine_identities, mark)

    staged_by_entity = {}
    for entity, fields in marts.ACTIVITY_FIELDS.items():
        raw_df = stream_input(spark, source, entity.raw_table, pace.files_per_batch)
        staged_by_entity[entity] = stage_raw(raw_df, entity, fields)
    milestones_df = marts.to_milestones(marts.build_activity_log(staged_by_entity))
    run_stream(milestones_df, warehouse, "stream_dim_contributors", process_batch, pace)
    return marts.classify_identities(read_merged(table))
