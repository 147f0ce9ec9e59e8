-- uses: human_pull_requests human_commits
-- The facts that count in the KPIs.
SELECT 'fact_pull_requests' AS fact, pr_id::VARCHAR AS item_key, author_id, total_changes,
       author_login, user_type
FROM human_pull_requests
UNION ALL
SELECT 'fact_commits', commit_sha, author_id, total_changes, author_login, user_type
FROM human_commits
