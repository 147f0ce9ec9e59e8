-- uses: current_pull_requests
-- Open work per repository and staleness band.
SELECT repo,
       CASE WHEN hours < 24 THEN 'In Last Day'
            WHEN hours < 168 THEN 'In Last Week'
            WHEN hours < 720 THEN 'In Last Month'
            ELSE 'Over Month' END AS staleness,
       count(*) AS num_prs,
       sum(total_changes)::BIGINT AS total_lines_changed,
       count(*) FILTER (total_changes < 50) AS small_prs,
       count(*) FILTER (total_changes BETWEEN 50 AND 200) AS medium_prs,
       count(*) FILTER (total_changes > 200) AS large_prs
FROM (SELECT *, date_diff('hour', created_at, updated_at) AS hours FROM current_pull_requests)
WHERE pr_state = 'open' AND NOT is_draft
GROUP BY ALL
