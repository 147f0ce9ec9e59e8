-- uses: current_commits
-- Weekly totals of current commits per account, computed at once.
SELECT date_trunc('week', commit_author_date)::DATE AS date_week, author_id,
       count(*) AS total_commits,
       count(*) FILTER (author_id = github_committer_id) AS local_commits,
       total_commits - local_commits AS web_commits,
       sum(additions)::BIGINT AS total_additions,
       sum(deletions)::BIGINT AS total_deletions,
       sum(total_changes)::BIGINT AS total_lines_touched
FROM current_commits
GROUP BY date_week, author_id
