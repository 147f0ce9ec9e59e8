-- uses: page_elements usable_details
-- Listed items with the bodies fetched within an hour of their page.
SELECT DISTINCT run_id, entity, page, position, item_key, body AS contents
FROM page_elements e JOIN usable_details d USING (run_id, entity, item_key)
WHERE d.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 1 HOUR
