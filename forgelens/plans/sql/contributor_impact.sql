-- uses: human_pull_requests
-- Weekly pull request volume per developer and size.
SELECT date_week, author_login AS active_developer,
       count(*) AS total_prs,
       count(*) FILTER (is_merged) AS merged_prs,
       sum(additions)::BIGINT AS total_additions,
       sum(deletions)::BIGINT AS total_deletions,
       sum(total_changes)::BIGINT AS total_lines_touched,
       sum(net_changes)::BIGINT AS total_net_lines,
       sum(changed_files)::BIGINT AS total_changed_files,
       round(sum(total_changes) / count(total_changes) * 100) / 100 AS avg_lines_per_pr,
       round(sum(total_changes) OVER w / nullif(count(DISTINCT author_login) OVER w, 0) * 100)
           / 100 AS overall_weekly_avg
FROM (SELECT *, date_trunc('week', created_at)::DATE AS date_week FROM human_pull_requests)
WHERE NOT is_draft
GROUP BY date_week, author_login, total_changes
WINDOW w AS (PARTITION BY date_week)
