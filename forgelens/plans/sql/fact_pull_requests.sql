-- uses: stg_pull_requests
-- Pull request facts.
SELECT pr_id, pr_number, pr_title, pr_state, is_draft, author_id, created_at, updated_at,
       closed_at, merged_at, merge_commit_sha, is_merged, comment_count, review_comment_count,
       commit_count, additions, deletions,
       additions::BIGINT + deletions AS total_changes,
       additions::BIGINT - deletions AS net_changes,
       changed_files, base_branch, repo
FROM stg_pull_requests
