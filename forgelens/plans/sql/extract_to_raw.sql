-- uses: all_documents ingest_pull_requests ingest_commits ingest_issues
-- What the raw tables hold per repository after a load.
SELECT table_name, repo,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended,
       count(*) AS rows_after,
       count(DISTINCT item_key) AS distinct_items
FROM (
    SELECT table_name, repo, item_key, false AS is_new FROM all_documents
    UNION ALL
    SELECT 'raw_data_pull_requests', repo, try_cast(contents ->> '$.id' AS BIGINT)::VARCHAR, true
    FROM ingest_pull_requests
    UNION ALL
    SELECT 'raw_data_commits', repo, contents ->> '$.sha', true FROM ingest_commits
    UNION ALL
    SELECT 'raw_data_issues', repo, issue_id::VARCHAR, true FROM ingest_issues
)
GROUP BY ALL
