-- uses: all_documents
-- Top-level keys and value types by load month.
WITH objects AS (
    SELECT table_name, date_trunc('month', _extracted_at)::DATE AS load_month, doc,
           count(*) OVER (PARTITION BY table_name, date_trunc('month', _extracted_at)) AS total
    FROM all_documents
    WHERE doc IS NOT NULL
)
SELECT table_name, load_month, json_key,
       CASE json_type(doc, '/' || json_key)
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS documents,
       count(*) / max(total) AS share
FROM (SELECT *, unnest(json_keys(doc)) AS json_key FROM objects)
GROUP BY ALL
