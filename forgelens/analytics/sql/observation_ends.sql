-- Each repository is observed until its last load, or until the reporting date if that is earlier.
SELECT repo, least(max(_extracted_at), TIMESTAMP '2025-01-01') AS observed_until
FROM (FROM raw_data_pull_requests UNION ALL FROM raw_data_commits UNION ALL FROM raw_data_issues)
GROUP BY repo
