-- uses: stg_pull_requests stg_commits stg_issues
-- One row per staged row and column that a rule checks.
SELECT model, column_name, cell, repo, item_key, _extracted_at
FROM (
    SELECT 'stg_pull_requests' AS model, repo, pr_id::VARCHAR AS item_key, _extracted_at,
           unnest(['pr_id', 'pr_number', 'pr_state', 'author_id', 'created_at']) AS column_name,
           unnest([pr_id::VARCHAR, pr_number::VARCHAR, pr_state, author_id::VARCHAR,
                   created_at::VARCHAR]) AS cell
    FROM stg_pull_requests
    UNION ALL
    SELECT 'stg_commits', repo, commit_sha, _extracted_at,
           unnest(['commit_sha', 'commit_author_date', 'commit_message']),
           unnest([commit_sha, commit_author_date::VARCHAR, commit_message])
    FROM stg_commits
    UNION ALL
    SELECT 'stg_issues', repo, issue_id::VARCHAR, _extracted_at,
           unnest(['issue_id', 'issue_number', 'author_id', 'issue_state']),
           unnest([issue_id::VARCHAR, issue_number::VARCHAR, author_id::VARCHAR, issue_state])
    FROM stg_issues
)
