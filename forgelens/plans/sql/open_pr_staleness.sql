-- uses: human_pull_requests
-- Open pull requests with their staleness band.
SELECT pr_id, pr_number, pr_title, pr_state, is_draft, created_at, updated_at, author_id,
       additions, deletions, total_changes, author_login, user_type,
       date_trunc('week', created_at)::DATE AS week_opened,
       date_diff('hour', created_at, updated_at) AS hours_last_update,
       CASE WHEN hours_last_update < 24 THEN 'In Last Day'
            WHEN hours_last_update < 168 THEN 'In Last Week'
            WHEN hours_last_update < 720 THEN 'In Last Month'
            ELSE 'Over Month' END AS staleness
FROM human_pull_requests
WHERE pr_state = 'open' AND NOT is_draft
