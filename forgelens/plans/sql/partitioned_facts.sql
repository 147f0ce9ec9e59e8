-- uses: all_facts
-- Totals of both fact tables by month.
SELECT model AS table_name, date_trunc('month', event_time)::DATE AS date_month,
       count(*) AS row_count, count(DISTINCT item_key) AS distinct_items,
       sum(total_changes)::BIGINT AS total_changes
FROM all_facts
GROUP BY ALL
