"""Flatten each raw document into one typed staging row. Repeated extractions are not deduplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity

# Document fields of each staging model, in column order.
STAGED_FIELDS = {
    PULL_REQUESTS: """
        pr_id pr_number pr_node_id pr_title pr_state is_draft is_locked
        author_id author_login author_type created_at updated_at closed_at merged_at
        merge_commit_sha is_merged comment_count review_comment_count commit_count
        additions deletions changed_files html_url base_branch head_branch
    """.split(),
    COMMITS: """
        commit_sha commit_node_id commit_message comment_count
        commit_author_name commit_author_email commit_author_date
        github_author_id github_author_login github_author_type
        committer_name committer_email committer_date github_committer_id github_committer_login
        parents html_url additions deletions total_changes
    """.split(),
    ISSUES: """
        issue_id issue_number issue_node_id issue_title issue_state state_reason is_locked
        author_id author_login author_type assignee_login labels
        created_at updated_at closed_at comment_count html_url
    """.split(),
}


def stage_raw(
    raw_df: DataFrame,
    entity: Entity,
    fields: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the rows with non-null ``contents`` from a batch or streaming DataFrame.

    ``fields`` defaults to all of the entity's staged fields; a subset is cheaper to parse.
    With ``strict``, a malformed document or invalid value fails the job instead of yielding null.
    """
    fields = fields or STAGED_FIELDS[entity]
    parsed = parse_documents(
        raw_df.where(isnotnull("contents")), entity, fields, strict
    )
    return parsed.select(*fields, "_extracted_at", "repo")


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views for ``spark.sql``, without copying data."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
