-- uses: dim_contributors fact_pull_requests fact_commits
-- The size of each mart.
SELECT 'dim_contributors' AS relation, count(*) AS row_count FROM dim_contributors
UNION ALL
SELECT 'fact_pull_requests', count(*) FROM fact_pull_requests
UNION ALL
SELECT 'fact_commits', count(*) FROM fact_commits
