-- uses: current_pull_requests
-- Other pull requests in progress when each was opened.
SELECT p.pr_id, p.repo, p.author_id,
       if(p.author_id IS NULL, NULL, (
           SELECT count(*) FROM current_pull_requests o
           WHERE o.author_id = p.author_id AND o.created_at < p.created_at
             AND (o.closed_at IS NULL OR o.closed_at > p.created_at)
       )) AS author_open_prs,
       (
           SELECT count(*) FROM current_pull_requests o
           WHERE o.repo = p.repo AND o.created_at < p.created_at
             AND (o.closed_at IS NULL OR o.closed_at > p.created_at)
       ) AS repo_open_prs
FROM current_pull_requests p
WHERE p.created_at IS NOT NULL
