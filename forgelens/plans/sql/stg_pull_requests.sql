-- uses: pull_request_documents
-- Typed pull request rows.
SELECT * EXCLUDE (body, merged_by_id, doc, contents)
FROM pull_request_documents
WHERE contents IS NOT NULL
