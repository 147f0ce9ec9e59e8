-- uses: commit_documents
-- The newest copy of each commit.
SELECT *, github_author_id AS author_id, github_author_type AS author_type,
       coalesce(json_array_length(doc, '$.parents') >= 2, false) AS is_merge,
       doc ->> '$.parents[0].sha' AS first_parent,
       doc ->> '$.parents[1].sha' AS second_parent
FROM commit_documents
WHERE commit_sha IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY commit_sha ORDER BY _extracted_at DESC NULLS LAST, contents DESC, repo DESC
) = 1
