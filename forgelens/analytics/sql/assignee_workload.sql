-- uses: current_pull_requests current_issues
-- Open issues and pull requests per login.
SELECT login, count(*) FILTER (is_issue) AS open_issues, count(*) FILTER (NOT is_issue) AS open_prs,
       count(DISTINCT repo) AS repos, min(created_at) AS oldest_created_at
FROM (
    SELECT assignee_login AS login, true AS is_issue, repo, created_at
    FROM current_issues WHERE issue_state = 'open'
    UNION ALL
    SELECT author_login, false, repo, created_at
    FROM current_pull_requests WHERE pr_state = 'open' AND NOT is_draft
)
WHERE login IS NOT NULL
GROUP BY login
