-- uses: all_documents
-- Who did what and when.
SELECT author_id AS user_id, author_login, author_type AS user_type, activity_at, kind AS type
FROM all_documents
WHERE contents IS NOT NULL
