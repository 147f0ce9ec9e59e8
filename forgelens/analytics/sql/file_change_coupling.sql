-- uses: file_changes
-- Pairs of files that share three commits or more, and half of those of the less changed one.
WITH touches AS (
    SELECT *, count(*) OVER (PARTITION BY repo, filename) AS commits
    FROM (SELECT DISTINCT repo, commit_sha, filename FROM file_changes)
)
SELECT a.repo, a.filename AS file_a, b.filename AS file_b,
       a.commits AS commits_a, b.commits AS commits_b, count(*) AS shared_commits,
       count(*) / least(a.commits, b.commits) AS coupling
FROM touches a JOIN touches b ON a.commit_sha = b.commit_sha AND a.filename < b.filename
GROUP BY a.repo, a.filename, b.filename, a.commits, b.commits
HAVING shared_commits >= 3 AND coupling >= 0.5
