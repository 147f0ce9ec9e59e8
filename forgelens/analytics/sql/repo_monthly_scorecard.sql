-- uses: current_pull_requests current_issues current_commits
-- Events per repository and month.
SELECT repo, date_trunc('month', happened_at)::DATE AS date_month,
       count(*) FILTER (event = 'pr') AS prs_opened,
       count(*) FILTER (event = 'merge') AS prs_merged,
       count(*) FILTER (event = 'issue') AS issues_opened,
       count(*) FILTER (event = 'close') AS issues_closed,
       count(*) FILTER (event IN ('commit', 'merge commit')) AS commits,
       count(*) FILTER (event = 'merge commit') AS merge_commits,
       count(DISTINCT author_id) FILTER (author_type = 'User') AS active_contributors
FROM (
    SELECT repo, 'pr' AS event, created_at AS happened_at, author_id, author_type
    FROM current_pull_requests
    UNION ALL
    SELECT repo, 'merge', merged_at, NULL, NULL FROM current_pull_requests WHERE is_merged
    UNION ALL
    SELECT repo, 'issue', created_at, author_id, author_type FROM current_issues
    UNION ALL
    SELECT repo, 'close', closed_at, NULL, NULL FROM current_issues WHERE issue_state = 'closed'
    UNION ALL
    SELECT repo, if(is_merge, 'merge commit', 'commit'), commit_author_date, author_id, author_type
    FROM current_commits
)
WHERE happened_at IS NOT NULL
GROUP BY ALL
