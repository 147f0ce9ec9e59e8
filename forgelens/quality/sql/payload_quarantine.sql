-- uses: all_documents
-- Raw rows that cannot become a usable item.
SELECT table_name,
       CASE WHEN contents IS NULL THEN 'null_contents'
            WHEN doc IS NULL THEN 'not_object'
            WHEN item_key IS NULL THEN 'no_key'
            WHEN authored_at IS NULL THEN 'no_time' END AS reason,
       repo, _extracted_at, contents
FROM all_documents
WHERE reason IS NOT NULL
