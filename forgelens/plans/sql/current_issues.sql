-- uses: issue_documents
-- The newest copy of each issue.
SELECT *
FROM issue_documents
WHERE issue_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issue_id
    ORDER BY updated_at DESC NULLS LAST, _extracted_at DESC NULLS LAST, contents DESC, repo DESC
) = 1
