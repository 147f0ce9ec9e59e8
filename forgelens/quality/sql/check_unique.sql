-- uses: staged_cells dim_contributors
-- Key values that repeat.
SELECT model, column_name, if(column_name LIKE '%number', repo, NULL) AS repo,
       cell AS unique_field, count(*) AS n_records
FROM staged_cells
WHERE column_name IN ('pr_id', 'pr_number', 'commit_sha', 'issue_id', 'issue_number')
  AND cell IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
UNION ALL
SELECT 'dim_contributors', 'author_id', NULL, author_id::VARCHAR, count(*)
FROM dim_contributors
GROUP BY author_id
HAVING count(*) > 1
