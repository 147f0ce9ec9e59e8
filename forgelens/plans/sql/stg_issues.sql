-- uses: issue_documents
-- Typed issue rows.
SELECT * EXCLUDE (doc, contents) FROM issue_documents WHERE contents IS NOT NULL
