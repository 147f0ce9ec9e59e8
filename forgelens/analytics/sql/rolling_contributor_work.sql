-- uses: current_commits
-- Weekly commits with four-week totals.
WITH weeks AS (
    SELECT author_id, date_trunc('week', commit_author_date)::DATE AS date_week,
           count(*) AS commits, coalesce(sum(total_changes), 0)::BIGINT AS lines_touched
    FROM current_commits
    WHERE author_id IS NOT NULL AND author_type = 'User' AND commit_author_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.author_id, w.date_week, w.commits, w.lines_touched,
       sum(o.commits)::BIGINT AS commits_4w,
       sum(o.lines_touched)::BIGINT AS lines_touched_4w,
       w.commits - sum(if(o.date_week = w.date_week - 7, o.commits, 0))::BIGINT AS commits_change
FROM weeks w
JOIN weeks o ON o.author_id = w.author_id AND o.date_week BETWEEN w.date_week - 21 AND w.date_week
GROUP BY w.author_id, w.date_week, w.commits, w.lines_touched
