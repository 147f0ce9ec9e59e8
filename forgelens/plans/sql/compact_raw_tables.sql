-- uses: all_documents
-- Rows and bytes with and without identical documents.
SELECT table_name, repo,
       sum(copies)::BIGINT AS rows_before,
       count(contents) AS rows_after,
       coalesce(sum(copies * strlen(contents)), 0)::BIGINT AS bytes_before,
       coalesce(sum(strlen(contents)), 0)::BIGINT AS bytes_after
FROM (SELECT table_name, repo, contents, count(*) AS copies FROM all_documents GROUP BY ALL)
GROUP BY ALL
