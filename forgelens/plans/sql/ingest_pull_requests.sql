-- uses: detail_documents
-- The pull request documents to append.
SELECT * EXCLUDE (entity) FROM detail_documents WHERE entity = 'pulls'
