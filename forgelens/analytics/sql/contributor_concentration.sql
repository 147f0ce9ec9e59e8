-- uses: current_commits
-- How unevenly each repository's commits are spread over people.
WITH people AS (
    SELECT repo, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY repo) AS total,
           sum(count(*)) OVER (PARTITION BY repo ORDER BY count(*) DESC, author_id) AS running
    FROM current_commits
    WHERE author_id IS NOT NULL AND author_type = 'User'
    GROUP BY repo, author_id
), pairs AS (
    SELECT repo, sum(abs(a.n - b.n)) AS differences
    FROM people a JOIN people b USING (repo)
    GROUP BY repo
)
SELECT repo, sum(n)::BIGINT AS commits, count(*) AS contributors, max(n) / commits AS top_share,
       count(*) FILTER (2 * running <= total) + 1 AS core_contributors,
       differences / (2 * contributors * commits) AS gini
FROM people JOIN pairs USING (repo)
GROUP BY repo, differences
