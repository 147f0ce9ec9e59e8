"""Streaming job that maintains the queue of pull requests awaiting a first review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, isnotnull, lit

from forgelens.analytics.reviews import (
    is_qualifying_review,
    is_reviewable,
    filter_submitted_human_reviews,
)
from forgelens.functions.dates import week_start
from forgelens.models.current import parse_versions
from forgelens.operators.merging import merge_into, read_merged
from forgelens.operators.relational import lookup_join, top_n_per_group, union_all
from forgelens.operators.sequences import block_index, with_exclusive_prefix_sum
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.inputs import REVIEWS, stream_input
from forgelens.sources.scratch import Scratch
from forgelens.sources.tables import ProgressMarker, Warehouse, partition_by_id_block
from forgelens.streaming.current_state import newest_pull_requests
from forgelens.streaming.runner import TriggerConfig, run_stream

_ENTRY_COLUMNS = ["pr_id", "repo", "pr_number", "author_id", "created_at"]
_REVIEW_COLUMNS = ["pr_id", "reviewer_id", "submitted_at"]


def _get_two_latest_reviewers(reviews: DataFrame) -> DataFrame:
    """Return the two most recent reviewers of each pull request, with their latest review times.

    At most one can be the author, so two are enough to check whether anyone else submitted a
    review late enough to qualify.
    """
    last_submitted_at = F.max("submitted_at").alias("submitted_at")
    latest_reviews_df = reviews.groupBy("pr_id", "reviewer_id").agg(last_submitted_at)
    order_by = [desc("submitted_at"), "reviewer_id"]
    return top_n_per_group(latest_reviews_df, ["pr_id"], order_by, 2).drop("place")


def _get_waiting_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that are awaiting review.

    Only rows from the current batch have ``is_waiting`` set, so previously stored rows are dropped.
    """
    return entries.where("is_waiting").select(*_ENTRY_COLUMNS)


def stream_review_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a per-repository queue of open pull requests awaiting a first review, oldest first.

    Reviews may arrive before their pull request, and a newer version may change its state, author
    or creation time, so each batch re-evaluates every pull request it references. Queue positions
    are computed at read time, so removing an entry does not require updating the others.
    """
    warehouse = Warehouse(spark, output)
    pr_table, reviews_table, queue_table = (
        warehouse.table(f"live_review_{suffix}", partition_by_id_block("pr_id"))
        for suffix in ("subjects", "sightings", "queue")
    )
    raw_df = stream_input(spark, source, PULL_REQUESTS.raw_table, pace.files_per_batch)
    pr_stream_df = parse_versions(
        raw_df, PULL_REQUESTS, [*_ENTRY_COLUMNS, "pr_state", "is_draft", "author_type"]
    )
    review_stream_df = filter_submitted_human_reviews(
        stream_input(spark, source, REVIEWS, pace.files_per_batch)
    )

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        with Scratch(spark) as scratch:
            batch_df, is_review = scratch.save(batch_df), isnotnull("reviewer_id")
            updates_df = batch_df.where(~is_review).select(*pr_stream_df.columns)
            merge_into(pr_table, updates_df, ["pr_id"], newest_pull_requests, mark)
            updates_df = batch_df.where(is_review).select(*_REVIEW_COLUMNS)
            merge_into(
                reviews_table, updates_df, ["pr_id"], _get_two_latest_reviewers, mark
            )

            affected_ids_df = scratch.save(batch_df.select("pr_id").distinct())
            partitions = queue_table.partitions_of(affected_ids_df)
            prs_df, reviews_df = (
                lookup_join(
                    read_merged(table, partitions),
                    affected_ids_df,
                    ["pr_id"],
                    "left_semi",
                )
                for table in (pr_table, reviews_table)
            )
            is_eligible = (col("pr_state") == "open") & is_reviewable()
            review_status_df = (
                prs_df.join(reviews_df, "pr_id", "left")
                .groupBy(*_ENTRY_COLUMNS)
                .agg(
                    bool_and(
                        is_eligible & ~is_qualifying_review().eqNullSafe(True)
                    ).alias("is_waiting")
                )
            )
            merge_into(
                queue_table, review_status_df, ["pr_id"], _get_waiting_entries, mark
            )

    stream_df = union_all([pr_stream_df, review_stream_df.select(*_REVIEW_COLUMNS)])
    run_stream(stream_df, warehouse, "stream_review_queue", process_batch, pace)
    return _with_queue_position(read_merged(queue_table))


def _with_queue_position(entries: DataFrame) -> DataFrame:
    bucketed_df = entries.withColumns(
        {
            "week": week_start("created_at"),
            "id_block": block_index("pr_id"),
            "one": lit(1),
        }
    )
    order_by = ["week", "created_at", "id_block", "pr_id"]
    ranked_df = with_exclusive_prefix_sum(
        bucketed_df, ["repo"], order_by, "one", "ahead"
    )
    return ranked_df.select(*_ENTRY_COLUMNS, (col("ahead") + 1).alias("place"))
