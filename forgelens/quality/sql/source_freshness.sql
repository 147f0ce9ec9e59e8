-- uses: all_documents
-- Last load and late items per raw table and repository.
SELECT table_name, repo,
       max(last_seen) AS last_loaded_at,
       coalesce(last_loaded_at < TIMESTAMP '2025-01-01' - INTERVAL 7 DAY, true) AS is_stale,
       count(item_key) AS item_count,
       count(item_key) FILTER (first_seen > began + INTERVAL 720 HOUR) AS late_items
FROM (
    SELECT DISTINCT repo,
           unnest(['raw_data_pull_requests', 'raw_data_commits', 'raw_data_issues']) AS table_name
    FROM all_documents
)
LEFT JOIN (
    SELECT table_name, repo, item_key, min(activity_at) AS began,
           min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen
    FROM all_documents
    GROUP BY ALL
) USING (table_name, repo)
GROUP BY table_name, repo
