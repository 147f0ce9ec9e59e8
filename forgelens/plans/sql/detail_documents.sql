-- uses: flatten_pages usable_details
-- Listed items with their latest usable detail.
SELECT run_id, entity, page, position, repo, item_key, body AS contents
FROM flatten_pages
JOIN usable_details USING (run_id, entity, item_key)
JOIN extraction_runs USING (run_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id, entity, page, position ORDER BY fetched_at DESC, body DESC) = 1
