"""Entity definitions and JSON field mappings for pull requests, issues and commits."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Field(NamedTuple):
    """A dotted JSON path and its field type, which is a key of ``documents.FIELD_READERS``."""

    path: str
    type: str = "string"


@dataclass(frozen=True)
class Entity:
    """An entity type and its names in the API, the warehouse and the activity log."""

    raw_table: str
    staging_view: str
    listing: str
    kind: str
    key: str
    fields: Mapping[str, Field] = field(compare=False, repr=False)


# Fields shared by pull requests and issues.
_ISSUE_AND_PR_FIELDS = {
    "author_id": Field("user.id", "bigint"),
    "author_login": Field("user.login"),
    "author_type": Field("user.type"),
    "activity_at": Field("created_at", "timestamp"),
    "created_at": Field("created_at", "timestamp"),
    "updated_at": Field("updated_at", "timestamp"),
    "closed_at": Field("closed_at", "timestamp"),
    "is_locked": Field("locked", "boolean"),
    "comment_count": Field("comments", "int"),
    "html_url": Field("html_url"),
    "body": Field("body"),
}

PULL_REQUESTS = Entity(
    raw_table="raw_data_pull_requests",
    staging_view="stg_pull_requests",
    listing="pulls",
    kind="pr",
    key="pr_id",
    fields={
        **_ISSUE_AND_PR_FIELDS,
        "pr_id": Field("id", "bigint"),
        "pr_number": Field("number", "int"),
        "pr_node_id": Field("node_id"),
        "pr_title": Field("title"),
        "pr_state": Field("state"),
        "is_draft": Field("draft", "boolean"),
        "author_association": Field("author_association"),
        "is_merged": Field("merged", "boolean"),
        "merged_at": Field("merged_at", "timestamp"),
        "merged_by_id": Field("merged_by.id", "bigint"),
        "merged_by_type": Field("merged_by.type"),
        "merge_commit_sha": Field("merge_commit_sha"),
        "review_comment_count": Field("review_comments", "int"),
        "commit_count": Field("commits", "int"),
        "additions": Field("additions", "int"),
        "deletions": Field("deletions", "int"),
        "changed_files": Field("changed_files", "int"),
        "base_branch": Field("base.ref"),
        "head_branch": Field("head.ref"),
        "closes_issues": Field("body", "closed_issues"),
    },
)

ISSUES = Entity(
    raw_table="raw_data_issues",
    staging_view="stg_issues",
    listing="issues",
    kind="issue",
    key="issue_id",
    fields={
        **_ISSUE_AND_PR_FIELDS,
        "issue_id": Field("id", "bigint"),
        "issue_number": Field("number", "int"),
        "issue_node_id": Field("node_id"),
        "issue_title": Field("title"),
        "issue_state": Field("state"),
        "state_reason": Field("state_reason"),
        "assignee_login": Field("assignee.login"),
        "labels": Field("labels", "json"),
        "label_names": Field("labels", "names"),
    },
)

# A commit's author and committer each have two identities: the Git identity (under ``commit``)
# and the GitHub account linked to that email address. The ``author_`` fields and ``activity_at``
# give commits the same column names as pull requests and issues.
COMMITS = Entity(
    raw_table="raw_data_commits",
    staging_view="stg_commits",
    listing="commits",
    kind="commit",
    key="commit_sha",
    fields={
        "author_id": Field("author.id", "bigint"),
        "author_login": Field("author.login"),
        "author_type": Field("author.type"),
        "activity_at": Field("commit.committer.date", "timestamp"),
        "commit_sha": Field("sha"),
        "commit_node_id": Field("node_id"),
        "commit_message": Field("commit.message"),
        "comment_count": Field("commit.comment_count", "int"),
        "commit_author_name": Field("commit.author.name"),
        "commit_author_email": Field("commit.author.email"),
        "commit_author_date": Field("commit.author.date", "timestamp"),
        "committer_name": Field("commit.committer.name"),
        "committer_email": Field("commit.committer.email"),
        "committer_date": Field("commit.committer.date", "timestamp"),
        "github_author_id": Field("author.id", "bigint"),
        "github_author_login": Field("author.login"),
        "github_author_type": Field("author.type"),
        "github_committer_id": Field("committer.id", "bigint"),
        "github_committer_login": Field("committer.login"),
        "html_url": Field("html_url"),
        "additions": Field("stats.additions", "int"),
        "deletions": Field("stats.deletions", "int"),
        "total_changes": Field("stats.total", "int"),
        "parents": Field("parents", "json"),
        "parent_shas": Field("parents", "shas"),
        "parent_count": Field("parents", "length"),
        "files": Field("files", "file_changes"),
    },
)

ENTITIES = (PULL_REQUESTS, COMMITS, ISSUES)
