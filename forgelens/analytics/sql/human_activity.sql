-- uses: current_items
-- Current items that a person's account made at a known time.
SELECT * FROM current_items WHERE is_human AND activity_at IS NOT NULL
