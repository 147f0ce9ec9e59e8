-- uses: current_pull_requests
-- Correlation of size and staleness, per repository and overall.
WITH points AS (
    SELECT unnest([repo, NULL]) AS repo, total_changes AS x,
           date_diff('hour', created_at, updated_at) AS y
    FROM current_pull_requests
    WHERE pr_state = 'open' AND NOT is_draft AND author_type = 'User'
      AND x IS NOT NULL AND y IS NOT NULL
), ranked AS (
    SELECT *,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM points
    WINDOW by_x AS (PARTITION BY repo ORDER BY x), by_y AS (PARTITION BY repo ORDER BY y)
)
SELECT repo, count(*) AS num_prs,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(x_rank, y_rank), 9), NULL) AS spearman
FROM ranked
GROUP BY repo
