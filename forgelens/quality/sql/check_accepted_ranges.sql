-- uses: all_facts
-- Implausible line counts.
SELECT model, column_name, item_key, line_count,
       CASE WHEN line_count < 0 THEN 'negative'
            WHEN line_count > 1000000 THEN 'over_1m' ELSE 'over_500k' END AS finding,
       count(*) AS n_records
FROM all_facts UNPIVOT (line_count FOR column_name IN (additions, deletions, total_changes))
WHERE line_count NOT BETWEEN 0 AND 500000
GROUP BY ALL
