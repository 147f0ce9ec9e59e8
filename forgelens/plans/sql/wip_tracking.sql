-- uses: open_pr_staleness
-- Open work per week, developer and staleness band.
SELECT week_opened, author_login, staleness,
       count(DISTINCT pr_id) AS num_prs,
       avg(hours_last_update) AS avg_hours_since_last_update,
       avg_hours_since_last_update / 24 AS avg_days_since_last_update,
       sum(additions)::BIGINT AS total_additions,
       sum(deletions)::BIGINT AS total_deletions,
       sum(total_changes)::BIGINT AS total_lines_changed,
       round(total_additions / count(additions) * 100) / 100 AS avg_additions,
       round(total_deletions / count(deletions) * 100) / 100 AS avg_deletions,
       round(total_lines_changed / count(total_changes) * 100) / 100 AS avg_total_changes,
       count(*) FILTER (total_changes < 50) AS small_prs,
       count(*) FILTER (total_changes BETWEEN 50 AND 200) AS medium_prs,
       count(*) FILTER (total_changes > 200) AS large_prs
FROM open_pr_staleness
GROUP BY week_opened, author_login, staleness
