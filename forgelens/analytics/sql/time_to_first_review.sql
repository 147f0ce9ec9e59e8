-- uses: first_reviews
-- Hours to the first review per repository and month of opening.
SELECT repo, date_trunc('month', created_at)::DATE AS date_month,
       count(*) AS num_prs, count(hours) AS reviewed_prs, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT *, date_diff('hour', created_at, first_review_at) AS hours FROM first_reviews)
GROUP BY ALL
