-- uses: fact_pull_requests fact_commits
-- The rows of both fact tables with the columns they share.
SELECT 'fact_pull_requests' AS model, pr_id::VARCHAR AS item_key, created_at AS event_time,
       additions::BIGINT AS additions, deletions::BIGINT AS deletions, total_changes
FROM fact_pull_requests
UNION ALL
SELECT 'fact_commits', commit_sha, commit_author_date, additions, deletions, total_changes
FROM fact_commits
