-- uses: detail_documents
-- The commit documents to append.
SELECT * EXCLUDE (entity) FROM detail_documents WHERE entity = 'commits'
