-- uses: human_pull_requests
-- Hours to merge per distinct copy of a merged pull request.
SELECT date_trunc('month', created_at)::DATE AS date_month, author_login, pr_id,
       comment_count, review_comment_count, commit_count,
       date_diff('hour', created_at, merged_at) AS time_to_merge_hours
FROM human_pull_requests
WHERE is_merged AND NOT is_draft
GROUP BY author_login, pr_id, comment_count, review_comment_count, commit_count,
         created_at, merged_at
