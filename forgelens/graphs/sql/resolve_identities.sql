-- uses: stg_commits
-- Identities grouped by everything that chains of links reach.
WITH RECURSIVE links AS (
    SELECT DISTINCT 'account:' || github_author_id AS a,
                    'email:' || nullif(lower(trim(commit_author_email, ' ')), '') AS b
    FROM stg_commits
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach AS (
    SELECT a AS identity, a AS other FROM edges WHERE a IS NOT NULL
    UNION
    SELECT identity, b FROM reach JOIN edges ON a = other WHERE b IS NOT NULL
)
SELECT identity, min(other) AS person,
       count(*) FILTER (other LIKE 'account:%') AS accounts,
       count(*) FILTER (other LIKE 'email:%') AS emails
FROM reach
GROUP BY identity
