-- uses: current_pull_requests current_issues
-- Items open at the start of each Monday.
SELECT repo, kind, monday::DATE AS date_week, count(*) AS open_items,
       avg(monday::DATE - created_at::DATE) AS avg_age_days
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('week', created_at)::TIMESTAMP, TIMESTAMP '2024-12-30', INTERVAL 7 DAY
    )) AS monday
    FROM (
        SELECT repo, 'pr' AS kind, created_at, closed_at FROM current_pull_requests
        UNION ALL
        SELECT repo, 'issue', created_at, closed_at FROM current_issues
    )
)
WHERE created_at <= monday AND (closed_at IS NULL OR closed_at > monday)
GROUP BY ALL
