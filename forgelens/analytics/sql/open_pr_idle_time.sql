-- uses: current_pull_requests
-- Open pull requests ranked by idle time.
SELECT pr_id, repo, author_login,
       date_diff('hour', updated_at, TIMESTAMP '2025-01-01') AS idle_hours,
       date_diff('hour', created_at, TIMESTAMP '2025-01-01') AS age_hours,
       CASE WHEN idle_hours < 24 THEN 'In Last Day'
            WHEN idle_hours < 168 THEN 'In Last Week'
            WHEN idle_hours < 720 THEN 'In Last Month'
            ELSE 'Over Month' END AS staleness,
       row_number() OVER (PARTITION BY repo ORDER BY idle_hours DESC NULLS LAST, pr_id) AS idle_rank
FROM current_pull_requests
WHERE pr_state = 'open' AND NOT is_draft
