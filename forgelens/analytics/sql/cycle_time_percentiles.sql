-- uses: current_pull_requests
-- Exact percentiles of merge time by month and size.
SELECT date_trunc('month', created_at)::DATE AS date_month,
       CASE WHEN total_changes IS NULL THEN 'unknown' WHEN total_changes < 50 THEN 'small'
            WHEN total_changes <= 200 THEN 'medium' ELSE 'large' END AS size_band,
       count(*) AS num_prs,
       quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.75) AS p75_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT *, date_diff('hour', created_at, merged_at) AS hours FROM current_pull_requests)
WHERE is_merged AND NOT is_draft AND author_type = 'User' AND hours IS NOT NULL
GROUP BY ALL
