-- uses: current_commits
-- Root and depth of each commit, found by descending from the roots.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT commit_sha, first_parent, repo FROM current_commits
), placed AS (
    SELECT commit_sha, commit_sha AS root_sha, 0::BIGINT AS depth,
           first_parent IS NULL AS is_complete
    FROM links
    WHERE first_parent IS NULL OR first_parent NOT IN (SELECT commit_sha FROM links)
    UNION ALL
    SELECT c.commit_sha, p.root_sha, p.depth + 1, p.is_complete
    FROM placed p JOIN links c ON c.first_parent = p.commit_sha
)
SELECT commit_sha, repo, root_sha, depth, coalesce(is_complete, false) AS is_complete
FROM links LEFT JOIN placed USING (commit_sha)
