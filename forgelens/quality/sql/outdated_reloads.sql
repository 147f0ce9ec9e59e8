-- uses: all_documents
-- Items whose last loaded copy is older than another of their copies.
SELECT table_name, item_key::BIGINT AS item_id, repo, _extracted_at AS last_loaded_at,
       updated_at AS loaded_updated_at, max(updated_at) OVER item AS newest_updated_at
FROM all_documents
WHERE item_key IS NOT NULL AND updated_at IS NOT NULL AND _extracted_at IS NOT NULL
WINDOW item AS (PARTITION BY table_name, item_key)
QUALIFY row_number() OVER (item ORDER BY _extracted_at DESC, updated_at DESC, repo DESC) = 1
    AND loaded_updated_at < newest_updated_at
