-- uses: stg_commits
-- Runs of commits at most two hours apart.
WITH commits AS (
    SELECT DISTINCT github_author_id AS author_id, commit_sha, commit_author_date AS made_at
    FROM stg_commits
    WHERE github_author_id IS NOT NULL AND commit_sha IS NOT NULL AND commit_author_date IS NOT NULL
), breaks AS (
    SELECT *, made_at > lag(made_at) OVER (PARTITION BY author_id ORDER BY made_at)
                  + INTERVAL 2 HOUR AS follows_break
    FROM commits
), numbered AS (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY author_id ORDER BY made_at) AS n
    FROM breaks
)
SELECT author_id, min(made_at) AS session_start, max(made_at) AS session_end, count(*) AS commits
FROM numbered
GROUP BY author_id, n
