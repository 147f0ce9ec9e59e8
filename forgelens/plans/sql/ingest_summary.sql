-- uses: flatten_pages usable_details
-- Listed, extracted and skipped items per run and entity.
SELECT run_id, entity,
       count(position) AS listed,
       count(*) FILTER (outcome = 'extracted') AS extracted,
       count(*) FILTER (outcome = 'skipped') AS skipped
FROM (SELECT run_id, unnest(['pulls', 'commits', 'issues']) AS entity FROM extraction_runs)
LEFT JOIN (
    SELECT *,
           CASE WHEN entity = 'issues' AND json_exists(item, '$.pull_request') THEN 'ignored'
                WHEN entity = 'issues' AND json_type(item) = 'OBJECT' THEN 'extracted'
                WHEN EXISTS (
                    SELECT 1 FROM usable_details d
                    WHERE d.run_id = i.run_id AND d.entity = i.entity AND d.item_key = i.item_key
                ) THEN 'extracted'
                ELSE 'skipped' END AS outcome
    FROM flatten_pages i
) USING (run_id, entity)
GROUP BY run_id, entity
