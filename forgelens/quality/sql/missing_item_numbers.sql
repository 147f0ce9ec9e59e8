-- uses: stg_pull_requests stg_issues
-- Gaps in each repository's item numbers.
SELECT repo,
       lag(number, 1, 0) OVER (PARTITION BY repo ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing,
       number::BIGINT - first_missing AS missing_count
FROM (
    SELECT repo, pr_number AS number FROM stg_pull_requests
    UNION
    SELECT repo, issue_number FROM stg_issues
)
WHERE number > 0
QUALIFY missing_count > 0
