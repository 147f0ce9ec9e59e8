-- uses: current_pull_requests current_commits
-- The branch of each merged pull request, walked one commit at a time.
WITH RECURSIVE walk AS (
    SELECT p.pr_id, p.commit_count, p.merged_at, 0 AS step, NULL::VARCHAR AS commit_sha,
           m.second_parent AS next_sha, []::VARCHAR[] AS visited
    FROM current_pull_requests p JOIN current_commits m ON m.commit_sha = p.merge_commit_sha
    WHERE p.is_merged
    UNION ALL
    SELECT w.pr_id, w.commit_count, w.merged_at, w.step + 1, c.commit_sha,
           c.first_parent, list_append(w.visited, c.commit_sha)
    FROM walk w JOIN current_commits c ON c.commit_sha = w.next_sha
    WHERE w.step < w.commit_count AND NOT list_contains(w.visited, c.commit_sha)
)
SELECT pr_id, step, commit_sha, author_id,
       date_diff('hour', commit_author_date, merged_at) AS hours_to_merge
FROM walk JOIN current_commits USING (commit_sha)
