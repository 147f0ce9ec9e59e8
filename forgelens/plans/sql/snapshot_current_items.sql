-- uses: current_items
-- Distinct items per kind and repository.
SELECT kind, repo, count(*) AS items, max(activity_at) AS last_activity_at
FROM current_items
GROUP BY ALL
