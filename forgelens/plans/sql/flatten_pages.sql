-- uses: page_elements
-- Listed items up to each run's cap and each listing's end.
SELECT e.run_id, e.entity, e.page, e.position, e.item_key, e.item
FROM page_elements e JOIN extraction_runs r USING (run_id)
WHERE e.page BETWEEN 1 AND coalesce(r.max_pages, 10)
  AND NOT EXISTS (
      SELECT 1 FROM api_pages p
      WHERE p.run_id = e.run_id AND p.entity = e.entity AND p.page BETWEEN 1 AND e.page
        AND (p.status = 422 OR (p.status = 200 AND try(json(p.body))::VARCHAR = '[]'))
  )
