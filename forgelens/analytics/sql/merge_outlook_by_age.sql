-- uses: current_pull_requests observation_ends
-- Cumulative shares of merged, abandoned and open pull requests by size and age.
WITH observed AS (
    SELECT CASE WHEN total_changes IS NULL THEN 'unknown' WHEN total_changes < 50 THEN 'small'
                WHEN total_changes <= 200 THEN 'medium' ELSE 'large' END AS size_band,
           date_diff('hour', created_at, if(closed_at <= '2025-01-01', closed_at, observed_until))
               AS hours,
           if(closed_at <= '2025-01-01', if(is_merged, 'merged', 'abandoned'), 'open') AS fate
    FROM current_pull_requests JOIN observation_ends USING (repo)
    WHERE NOT is_draft AND hours >= 0
), rates AS (
    SELECT size_band, hours // 24 AS age_days,
           (sum(count(*)) OVER (PARTITION BY size_band ORDER BY age_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (fate = 'merged') / at_risk AS merging,
           count(*) FILTER (fate = 'abandoned') / at_risk AS abandoning
    FROM observed
    GROUP BY size_band, age_days
), reached AS (
    SELECT *, coalesce(product(1 - merging - abandoning) OVER (
        PARTITION BY size_band ORDER BY age_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS open_before
    FROM rates
)
SELECT size_band, age_days, at_risk,
       sum(open_before * merging) OVER w AS merged_share,
       sum(open_before * abandoning) OVER w AS abandoned_share,
       1 - merged_share - abandoned_share AS open_share
FROM reached
WINDOW w AS (PARTITION BY size_band ORDER BY age_days)
