-- uses: pull_request_documents commit_documents issue_documents
-- The rows of all three raw tables with the fields they share.
SELECT 'raw_data_pull_requests' AS table_name, 'pr' AS kind, pr_id::VARCHAR AS item_key,
       author_id, author_login, author_type, created_at AS activity_at, created_at AS authored_at,
       updated_at, doc, contents, _extracted_at, repo
FROM pull_request_documents
UNION ALL
SELECT 'raw_data_issues', 'issue', issue_id::VARCHAR,
       author_id, author_login, author_type, created_at, created_at,
       updated_at, doc, contents, _extracted_at, repo
FROM issue_documents
UNION ALL
SELECT 'raw_data_commits', 'commit', commit_sha,
       github_author_id, github_author_login, github_author_type, committer_date,
       commit_author_date, NULL, doc, contents, _extracted_at, repo
FROM commit_documents
