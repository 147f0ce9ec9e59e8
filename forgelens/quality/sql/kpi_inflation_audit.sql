-- uses: fact_commits dim_contributors
-- Reported weekly commits against the distinct commits behind them.
SELECT date_trunc('week', commit_author_date)::DATE AS date_week,
       sum(times)::BIGINT AS reported_commits,
       count(*) AS fact_rows,
       count(DISTINCT commit_sha) AS distinct_commits,
       reported_commits - fact_rows AS excess_from_renames,
       fact_rows - distinct_commits AS excess_from_repeats
FROM (
    SELECT *, if(f.author_id IS NULL, 1, (
        SELECT count(*) FROM dim_contributors d
        WHERE d.author_id = f.author_id AND d.user_type = 'user'
    )) AS times
    FROM fact_commits f
)
WHERE times > 0
GROUP BY date_week
