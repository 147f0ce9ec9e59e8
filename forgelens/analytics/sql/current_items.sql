-- uses: all_documents
-- The newest copy of every item of any kind.
SELECT *, coalesce(author_id IS NOT NULL AND author_type = 'User', false) AS is_human
FROM all_documents
WHERE item_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kind, item_key
    ORDER BY updated_at DESC NULLS LAST, _extracted_at DESC NULLS LAST, contents DESC, repo DESC
) = 1
