-- uses: staged_cells dim_contributors fact_pull_requests fact_commits
-- Failures of each declared rule.
WITH rules AS (
    SELECT model, unnest(names) AS column_name, check_name
    FROM (VALUES
        ('stg_pull_requests', 'unique', ['pr_id', 'pr_number']),
        ('stg_pull_requests', 'not_null',
            ['pr_id', 'pr_number', 'pr_state', 'author_id', 'created_at']),
        ('stg_pull_requests', 'accepted_values', ['pr_state']),
        ('stg_commits', 'unique', ['commit_sha']),
        ('stg_commits', 'not_null', ['commit_sha', 'commit_author_date', 'commit_message']),
        ('stg_issues', 'unique', ['issue_id', 'issue_number']),
        ('stg_issues', 'not_null', ['issue_id', 'issue_number', 'author_id']),
        ('stg_issues', 'accepted_values', ['issue_state']),
        ('dim_contributors', 'unique', ['author_id']),
        ('dim_contributors', 'not_null', ['author_id', 'author_login']),
        ('dim_contributors', 'accepted_values', ['user_type']),
        ('fact_pull_requests', 'unique', ['pr_id', 'pr_number']),
        ('fact_pull_requests', 'not_null', ['pr_id', 'pr_number', 'author_id', 'created_at']),
        ('fact_pull_requests', 'relationships', ['author_id']),
        ('fact_commits', 'unique', ['commit_sha']),
        ('fact_commits', 'not_null', ['commit_sha', 'commit_author_date'])
    ) AS declared (model, check_name, names)
), cells AS (
    SELECT model, column_name, cell, repo FROM staged_cells
    UNION ALL
    SELECT 'dim_contributors', unnest(['author_id', 'author_login', 'user_type']),
           unnest([author_id::VARCHAR, author_login, user_type]), NULL
    FROM dim_contributors
    UNION ALL
    SELECT 'fact_pull_requests', unnest(['pr_id', 'pr_number', 'author_id', 'created_at']),
           unnest([pr_id::VARCHAR, pr_number::VARCHAR, author_id::VARCHAR, created_at::VARCHAR]),
           repo
    FROM fact_pull_requests
    UNION ALL
    SELECT 'fact_commits', unnest(['commit_sha', 'commit_author_date']),
           unnest([commit_sha, commit_author_date::VARCHAR]), repo
    FROM fact_commits
), counts AS (
    SELECT model, column_name, cell, count(*) AS n
    FROM cells
    GROUP BY model, column_name, cell, if(column_name LIKE '%number', repo, NULL)
)
SELECT model, column_name, check_name, 'error' AS severity,
       coalesce(sum(CASE
           WHEN check_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
           WHEN check_name = 'not_null' AND cell IS NULL THEN n
           WHEN check_name = 'accepted_values' AND NOT list_contains(
               if(column_name = 'user_type', ['user', 'non-user'], ['open', 'closed']), cell) THEN 1
           WHEN check_name = 'relationships' AND cell IS NOT NULL
               AND cell NOT IN (SELECT author_id::VARCHAR FROM dim_contributors) THEN n
       END), 0)::BIGINT AS failures
FROM rules LEFT JOIN counts USING (model, column_name)
GROUP BY model, column_name, check_name
