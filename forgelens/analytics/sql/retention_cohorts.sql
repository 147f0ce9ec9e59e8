-- uses: human_activity
-- Active people per cohort and month.
SELECT cohort_month, date_diff('month', cohort_month, activity_at)::INTEGER AS months_since,
       cohort_size, count(DISTINCT author_id) AS active_contributors,
       active_contributors / cohort_size AS retention
FROM human_activity
JOIN (
    SELECT author_id, date_trunc('month', min(activity_at))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM human_activity
    GROUP BY author_id
) USING (author_id)
GROUP BY cohort_month, months_since, cohort_size
