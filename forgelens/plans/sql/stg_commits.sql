-- uses: commit_documents
-- Typed commit rows.
SELECT * EXCLUDE (doc, contents) FROM commit_documents WHERE contents IS NOT NULL
