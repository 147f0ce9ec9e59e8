-- uses: human_activity
-- Runs of consecutive active weeks per person.
WITH weeks AS (
    SELECT author_id, week,
           week - 7 * (row_number() OVER (PARTITION BY author_id ORDER BY week))::INTEGER AS anchor
    FROM (SELECT DISTINCT author_id, date_trunc('week', activity_at)::DATE AS week
          FROM human_activity)
), runs AS (
    SELECT author_id, min(week) AS start, count(*) AS length,
           (min(week) - lag(max(week)) OVER (PARTITION BY author_id ORDER BY anchor)) // 7 - 1
               AS idle
    FROM weeks
    GROUP BY author_id, anchor
)
SELECT author_id, sum(length)::BIGINT AS active_weeks, count(*) AS streaks,
       max(length) AS longest_streak,
       first(start ORDER BY length DESC, start) AS longest_streak_start,
       coalesce(max(idle), 0) AS longest_break
FROM runs
GROUP BY author_id
