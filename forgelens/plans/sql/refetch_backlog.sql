-- uses: flatten_pages
-- Listed items for which no run of their repository has a usable detail.
SELECT repo, entity, item_key, listed_runs, coalesce(requests, 0) AS failed_requests, last_tried_at
FROM (
    SELECT repo, entity, item_key, count(DISTINCT run_id) AS listed_runs
    FROM flatten_pages JOIN extraction_runs USING (run_id)
    WHERE entity IN ('pulls', 'commits') AND item_key IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT repo, entity, item_key, count(*) AS requests, max(fetched_at) AS last_tried_at,
           bool_or(status = 200 AND try(json_type(body)) = 'OBJECT') AS is_fetched
    FROM (SELECT DISTINCT * FROM api_details) JOIN extraction_runs USING (run_id)
    GROUP BY ALL
) USING (repo, entity, item_key)
WHERE is_fetched IS NOT TRUE
