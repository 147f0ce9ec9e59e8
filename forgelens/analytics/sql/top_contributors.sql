-- uses: current_pull_requests current_commits
-- The five leading people per repository and year.
WITH totals AS (
    SELECT repo, year(happened_at)::INTEGER AS calendar_year, author_id,
           count(*) FILTER (is_pr) AS merged_prs, count(*) FILTER (NOT is_pr) AS commits,
           coalesce(sum(lines), 0)::BIGINT AS lines_touched
    FROM (
        SELECT repo, merged_at AS happened_at, author_id, author_type, true AS is_pr, 0 AS lines
        FROM current_pull_requests WHERE is_merged
        UNION ALL
        SELECT repo, commit_author_date, author_id, author_type, false, total_changes
        FROM current_commits
    )
    WHERE author_id IS NOT NULL AND author_type = 'User' AND happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT repo, calendar_year,
       (row_number() OVER (
           PARTITION BY repo, calendar_year ORDER BY merged_prs DESC, commits DESC, author_id
       ))::INTEGER AS place,
       author_id, merged_prs, commits, lines_touched
FROM totals
QUALIFY place <= 5
