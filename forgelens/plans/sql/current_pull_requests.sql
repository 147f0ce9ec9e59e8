-- uses: pull_request_documents
-- The newest copy of each pull request.
SELECT *, additions::BIGINT + deletions AS total_changes
FROM pull_request_documents
WHERE pr_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pr_id
    ORDER BY updated_at DESC NULLS LAST, _extracted_at DESC NULLS LAST, contents DESC, repo DESC
) = 1
