-- uses: current_items
-- Items per repository, per owner and overall.
SELECT CASE grouping(owner, repo) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'total' END AS level,
       owner, repo,
       count(*) FILTER (kind = 'pr') AS prs,
       count(*) FILTER (kind = 'issue') AS issues,
       count(*) FILTER (kind = 'commit') AS commits,
       count(*) FILTER (is_human) AS human_items,
       count(author_id) FILTER (NOT is_human) AS non_user_items,
       count(*) FILTER (author_id IS NULL) AS unlinked_items,
       count(DISTINCT author_id) FILTER (is_human) AS contributors
FROM (SELECT *, split_part(repo, '/', 1) AS owner FROM current_items)
GROUP BY ROLLUP (owner, repo)
