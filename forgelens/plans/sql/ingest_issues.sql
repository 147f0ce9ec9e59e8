-- uses: flatten_pages
-- The issue documents to append.
SELECT run_id, page, position, repo, try_cast(item ->> '$.id' AS BIGINT) AS issue_id,
       item AS contents
FROM flatten_pages JOIN extraction_runs USING (run_id)
WHERE entity = 'issues' AND json_type(item) = 'OBJECT' AND NOT json_exists(item, '$.pull_request')
