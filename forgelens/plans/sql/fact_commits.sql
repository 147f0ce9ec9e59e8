-- uses: stg_commits
-- Commit facts.
SELECT commit_sha, github_author_id AS author_id, commit_author_date,
       if(github_author_id = github_committer_id, 'local', 'web-based') AS commit_type,
       additions, deletions, total_changes, additions::BIGINT - deletions AS net_changes, repo
FROM stg_commits
