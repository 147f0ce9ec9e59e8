"""Code review reports: time to first review and approval status at merge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from forgelens.functions.dates import hours_between, month_start
from forgelens.models.current import read_current
from forgelens.operators.relational import lookup_join
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.inputs import REVIEWS, read_input
from forgelens.sources.scratch import materialize

WAIT_PERCENTILES = (50, 90)

# Review states that set a reviewer's verdict. A dismissal clears the previous verdict.
APPROVAL = "APPROVED"
OBJECTION = "CHANGES_REQUESTED"
DISMISSAL = "DISMISSED"


def filter_submitted_human_reviews(reviews: DataFrame) -> DataFrame:
    """Keep human reviews with a non-null pull request id, reviewer id and submission time."""
    human_reviews = reviews.where(col("reviewer_type") == "User")
    return human_reviews.dropna(subset=["pr_id", "reviewer_id", "submitted_at"])


def is_reviewable() -> Column:
    """Return whether a pull request is human-authored, not a draft and has a creation time."""
    return ~col("is_draft") & (col("author_type") == "User") & isnotnull("created_at")


def is_qualifying_review() -> Column:
    """Return whether a review, joined to its PR, is not a self-review and does not predate it."""
    return _is_not_self_review() & (col("submitted_at") >= col("created_at"))


def _is_not_self_review() -> Column:
    return ~col("reviewer_id").eqNullSafe(col("author_id"))


def _join_reviews(pull_requests: DataFrame, source: str) -> DataFrame:
    reviews = filter_submitted_human_reviews(
        read_input(pull_requests.sparkSession, source, REVIEWS)
    )
    return lookup_join(reviews, pull_requests, ["pr_id"], "inner")


def time_to_first_review(spark: SparkSession, source: str) -> DataFrame:
    """Report the hours from pull request creation to first review, per repository and month.

    Drafts, bot-authored pull requests, bot reviews and self-reviews are excluded. The percentiles
    are exact and are computed from a histogram of whole hours.
    """
    fields = ["is_draft", "author_type", "author_id", "created_at"]
    reviewable_prs = materialize(
        read_current(spark, source, PULL_REQUESTS, fields)
        .where(is_reviewable())
        .select("pr_id", "repo", "author_id", "created_at")
    )
    first_reviews = (
        _join_reviews(reviewable_prs, source)
        .where(is_qualifying_review())
        .groupBy("pr_id")
        .agg(F.min(hours_between("created_at", "submitted_at")).alias("hours"))
    )
    histogram = (
        reviewable_prs.join(first_reviews, "pr_id", "left")
        .groupBy("repo", month_start("created_at").alias("date_month"), "hours")
        .count()
    )
    hours, count = col("hours"), col("count")
    reviewed_count = F.sum(when(hours.isNotNull(), count).otherwise(0))
    percentiles = percentile(hours, [p / 100 for p in WAIT_PERCENTILES], count)
    return histogram.groupBy("repo", "date_month").agg(
        F.sum(count).alias("num_prs"),
        reviewed_count.alias("reviewed_prs"),
        try_divide(F.sum(hours * count), reviewed_count).alias("avg_hours"),
        *(
            percentiles[index].alias(f"p{p}_hours")
            for index, p in enumerate(WAIT_PERCENTILES)
        ),
    )


def merge_approval_audit(spark: SparkSession, source: str) -> DataFrame:
    """Classify each merged pull request by its review status at merge time, ignoring self-reviews.

    Only each reviewer's latest verdict up to the merge counts. ``outcome`` is ``overruled`` if a
    change request was outstanding, otherwise ``approved`` if there was an approval, ``no_verdict``
    if there were only comments or dismissed reviews, and ``unreviewed`` if there were no reviews.
    """
    fields = ["is_merged", "merged_at", "author_id", "merged_by_id"]
    merged_prs = materialize(
        read_current(spark, source, PULL_REQUESTS, fields).where(
            col("is_merged") & isnotnull("merged_at")
        )
    )
    is_verdict = col("state").isin(APPROVAL, OBJECTION, DISMISSAL)
    latest_verdict = F.max(
        when(is_verdict, struct("submitted_at", "review_id", "state"))
    )
    review_counts = (
        _join_reviews(merged_prs, source)
        .where(_is_not_self_review() & (col("submitted_at") <= col("merged_at")))
        .groupBy("pr_id", "reviewer_id")
        .agg(latest_verdict["state"].alias("verdict"))
        .groupBy("pr_id")
        .agg(
            F.count("*").alias("reviewers"),
            count_if(col("verdict") == APPROVAL).alias("approvals"),
            count_if(col("verdict") == OBJECTION).alias("objections"),
        )
    )
    outcome = (
        when(col("objections") > 0, "overruled")
        .when(col("approvals") > 0, "approved")
        .when(col("reviewers") > 0, "no_verdict")
        .otherwise("unreviewed")
    )
    return merged_prs.join(review_counts, "pr_id", "left").select(
        "pr_id",
        "repo",
        *(zeroifnull(name).alias(name) for name in review_counts.columns[1:]),
        outcome.alias("outcome"),
        (col("merged_by_id") == col("author_id")).alias("self_merged"),
    )
