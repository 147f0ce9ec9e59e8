-- Why each listing ended, and the pages read, failed and never landed before that.
WITH listings AS (
    SELECT run_id, unnest(['pulls', 'commits', 'issues']) AS entity, repo,
           coalesce(max_pages, 10) AS cap
    FROM extraction_runs
), landed AS (
    SELECT DISTINCT run_id, entity, page, status,
           CASE WHEN status = 200 AND try(json_type(body)) = 'ARRAY'
                THEN json_array_length(body) END AS items
    FROM api_pages
    WHERE page >= 1
), placed AS (
    SELECT *,
           min(page) FILTER ((status = 422 OR items = 0) AND page <= cap)
               OVER (PARTITION BY run_id, entity) AS end_page
    FROM listings LEFT JOIN landed USING (run_id, entity)
)
SELECT run_id, entity, repo,
       CASE WHEN cap < 1 THEN 'refused'
            WHEN bool_or(page = end_page AND status = 200) THEN 'exhausted'
            WHEN end_page IS NOT NULL THEN 'service_limit'
            WHEN max(page) >= cap THEN 'page_cap'
            ELSE 'stopped' END AS outcome,
       count(items) FILTER (page <= coalesce(end_page - 1, cap)) AS pages_read,
       count(page) FILTER (page <= coalesce(end_page - 1, cap) AND items IS NULL) AS pages_failed,
       coalesce(end_page - 1, greatest(least(cap, coalesce(max(page), 0)), 0))
           - pages_read - pages_failed AS pages_missing
FROM placed
GROUP BY run_id, entity, repo, cap, end_page
