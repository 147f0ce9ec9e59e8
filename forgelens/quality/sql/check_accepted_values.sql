-- uses: staged_cells
-- States other than open and closed.
SELECT model, column_name, cell AS value_field, count(*) AS n_records
FROM staged_cells
WHERE column_name IN ('pr_state', 'issue_state') AND cell NOT IN ('open', 'closed')
GROUP BY ALL
