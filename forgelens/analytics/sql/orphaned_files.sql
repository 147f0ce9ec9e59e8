-- uses: file_changes observation_ends
-- Files mostly changed by someone who has not committed to the repository for 180 days.
WITH changes AS (
    SELECT DISTINCT repo, filename, commit_sha, author_id, commit_author_date
    FROM file_changes
    WHERE author_id IS NOT NULL AND author_type = 'User' AND commit_author_date <= '2025-01-01'
)
SELECT repo, filename, commits, last_commit_at, author_id, own / commits AS author_share,
       author_last_seen_at
FROM (
    SELECT repo, filename, count(*) AS commits, max(commit_author_date) AS last_commit_at
    FROM changes GROUP BY ALL
)
JOIN (SELECT repo, filename, author_id, count(*) AS own FROM changes GROUP BY ALL)
    USING (repo, filename)
JOIN (
    SELECT repo, author_id, max(commit_author_date) AS author_last_seen_at
    FROM current_commits
    WHERE author_type = 'User' AND commit_author_date <= '2025-01-01'
    GROUP BY ALL
) USING (repo, author_id)
JOIN observation_ends USING (repo)
WHERE author_share > 0.5 AND author_last_seen_at < observed_until - INTERVAL 180 DAY
