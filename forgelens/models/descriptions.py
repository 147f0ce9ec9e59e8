"""Descriptions of the warehouse relations and columns, shown to SQL users."""

RELATION_DESCRIPTIONS = {
    "stg_pull_requests": "A pull request as one load saw it, in typed columns. Repeats stay.",
    "stg_commits": "A commit as one load saw it, in typed columns. Repeats stay.",
    "stg_issues": "An issue as one load saw it, in typed columns. Repeats stay.",
    "dim_contributors": "An account under one login and type. A renamed account has several rows.",
    "fact_pull_requests": "One sighting of a pull request with its size, so pr_id may repeat.",
    "fact_commits": "One sighting of a commit with its size, so commit_sha may repeat.",
    "contributor_work": "The commits that a person wrote in a week.",
    "contributor_impact": "The non-draft pull requests of one size that a person opened in a week.",
    "cycle_time_by_author": "The merged non-draft pull requests that a person opened in a month.",
    "wip_tracking": "A person's open non-draft pull requests of one week and staleness band.",
}

_COMMON_COLUMN_DESCRIPTIONS = {
    "repo": "Repository, as owner/name",
    "_extracted_at": "When the load that saw the item ran, in UTC",
    "html_url": "Address of the item's web page",
    "author_id": "Account of the author; null if deleted or not linked",
    "author_login": "Name of the author's account when it was seen; null if unknown",
    "author_type": "Kind of the author's account: User, Bot or Organization",
    "created_at": "When the item was opened, in UTC",
    "updated_at": "When the item last changed before this sighting, in UTC",
    "closed_at": "When the item was closed, in UTC; null while it is open",
    "is_locked": "Whether the discussion is closed to further comments",
    "comment_count": "Number of comments in the item's discussion",
    "additions": "Number of lines added",
    "deletions": "Number of lines removed",
    "total_changes": "Lines added plus removed; for a commit, as the service reports it",
    "net_changes": "Lines added less lines removed",
}

_PULL_REQUEST_COLUMN_DESCRIPTIONS = {
    "pr_id": "Identifies the pull request across all repositories",
    "pr_number": "Number of the pull request within its repository",
    "pr_node_id": "The service's opaque identifier of the pull request",
    "pr_title": "The pull request's one-line summary",
    "pr_state": "open or closed; a merged pull request is closed",
    "is_draft": "Whether the author has yet to mark it ready for review",
    "is_merged": "Whether its changes were taken into the base branch",
    "merged_at": "When it was merged, in UTC; null if it was not",
    "merge_commit_sha": "The commit that merged it, or a trial merge if it is not merged",
    "review_comment_count": "Number of comments on its changed lines",
    "commit_count": "Number of commits on its branch",
    "changed_files": "Number of files that it touches",
    "base_branch": "The branch that is to receive the changes",
    "head_branch": "The branch that holds the changes",
}

_ISSUE_COLUMN_DESCRIPTIONS = {
    "issue_id": "Identifies the issue across all repositories",
    "issue_number": "Number of the issue within its repository",
    "issue_node_id": "The service's opaque identifier of the issue",
    "issue_title": "The issue's one-line summary",
    "issue_state": "open or closed",
    "state_reason": "Why it was closed or reopened, such as completed or not_planned",
    "assignee_login": "Account that is to work on it; null if there is none",
    "labels": "JSON array of its tags, each an object with a name",
}

_COMMIT_COLUMN_DESCRIPTIONS = {
    "commit_sha": "The hash that identifies the commit",
    "commit_node_id": "The service's opaque identifier of the commit",
    "commit_message": "The author's whole account of the change",
    "commit_type": "local if the author's own account committed it, otherwise web-based",
    "commit_author_name": "Name of the author, as written in the commit",
    "commit_author_email": "Address of the author, as written in the commit",
    "commit_author_date": "When the change was first written, in UTC",
    "github_author_id": "Account linked to the author's address; null if there is none",
    "github_author_login": "Name of the account linked to the author's address",
    "github_author_type": "Kind of the account linked to the author's address",
    "committer_name": "Name of whoever applied the change, as written in the commit",
    "committer_email": "Address of whoever applied the change, as written in the commit",
    "committer_date": "When the change was applied, in UTC",
    "github_committer_id": "Account linked to the committer's address; null if there is none",
    "github_committer_login": "Name of the account linked to the committer's address",
    "parents": "JSON array of the commits that it follows, first parent first",
}

_CONTRIBUTOR_COLUMN_DESCRIPTIONS = {
    "user_type": "user for a person; non-user for bots, organisations and unknown kinds",
    "first_activity_at": "Time of the earliest pull request, issue or commit",
    "last_activity_at": "Time of the latest pull request, issue or commit",
    "first_commit_at": "When the earliest commit was applied; null without commits",
    "first_issue_at": "When the earliest issue was opened; null without issues",
    "first_pr_at": "When the earliest pull request was opened; null without any",
}

_KPI_DESCRIPTIONS = {
    "date_week": "Monday of the week in which the work was written or opened",
    "week_opened": "Monday of the week in which the pull requests were opened",
    "date_month": "First day of the month in which the pull requests were opened",
    "active_developer": "Login of the author; null pools all unknown authors",
    "staleness": "Band of the time from opening to the last update: day, week, month or more",
    "total_commits": "Sightings of commits; one that was loaded twice counts twice",
    "local_commits": "Distinct commits that the author's own account applied",
    "web_commits": "Distinct commits that another or an unknown account applied",
    "total_prs": "Sightings of pull requests; one that was loaded twice counts twice",
    "merged_prs": "Sightings in which the pull request was merged",
    "num_prs": "Number of distinct pull requests",
    "small_prs": "Sightings with fewer than 50 changed lines",
    "medium_prs": "Sightings with 50 to 200 changed lines",
    "large_prs": "Sightings with more than 200 changed lines",
    "total_additions": "Sum of the lines added",
    "total_deletions": "Sum of the lines removed",
    "total_lines_touched": "Sum of the lines added or removed",
    "total_lines_changed": "Sum of the lines that the open work adds or removes",
    "total_net_lines": "Sum of the lines added, less those removed",
    "total_changed_files": "Sum of the numbers of files that the pull requests touch",
    "avg_additions": "Mean of the lines added, to two decimals",
    "avg_deletions": "Mean of the lines removed, to two decimals",
    "avg_total_changes": "Mean of the lines added or removed, to two decimals",
    "avg_lines_per_commit": "Mean size of a commit in lines, to two decimals",
    "avg_lines_per_pr": "Mean size of a pull request in lines, to two decimals",
    "overall_weekly_avg": "The sizes of all the week's rows, added up, per named developer",
    "avg_time_to_merge_hours": "Mean clock hours from opening to merge",
    "avg_time_to_merge_days": "Mean time from opening to merge, in days of 24 hours",
    "avg_hours_since_last_update": "Mean clock hours from opening to the last update",
    "avg_days_since_last_update": "Mean time from opening to the last update, in days of 24 hours",
    "num_comments": "Sum of the comments in the pull requests' discussions",
    "num_review_comments": "Sum of the comments on their changed lines",
    "num_all_comments": "Comments of both kinds together",
    "num_commits": "Sum of the commits on the pull requests' branches",
    "comments_per_pr": "Comments of both kinds for each distinct pull request",
    "commits_per_pr": "Branch commits for each distinct pull request",
}

# A column name has the same meaning in every relation, so descriptions are keyed by name alone.
COLUMN_DESCRIPTIONS = (
    _COMMON_COLUMN_DESCRIPTIONS
    | _PULL_REQUEST_COLUMN_DESCRIPTIONS
    | _ISSUE_COLUMN_DESCRIPTIONS
    | _COMMIT_COLUMN_DESCRIPTIONS
    | _CONTRIBUTOR_COLUMN_DESCRIPTIONS
    | _KPI_DESCRIPTIONS
)
