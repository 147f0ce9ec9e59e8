-- uses: human_commits
-- Weekly commit activity per developer.
SELECT date_trunc('week', commit_author_date)::DATE AS date_week,
       author_login AS active_developer,
       count(*) AS total_commits,
       count(DISTINCT commit_sha) FILTER (commit_type = 'local') AS local_commits,
       count(DISTINCT commit_sha) FILTER (commit_type = 'web-based') AS web_commits,
       sum(additions)::BIGINT AS total_additions,
       sum(deletions)::BIGINT AS total_deletions,
       sum(total_changes)::BIGINT AS total_lines_touched,
       sum(net_changes)::BIGINT AS total_net_lines,
       round(sum(total_changes) / count(total_changes) * 100) / 100 AS avg_lines_per_commit
FROM human_commits
GROUP BY ALL
