-- uses: current_pull_requests current_commits
-- Merged pull requests beside their merge commits.
SELECT p.pr_id, p.repo, p.merge_commit_sha,
       CASE WHEN c.commit_sha IS NULL THEN 'missing'
            WHEN c.is_merge THEN 'merge' ELSE 'linear' END AS merge_style,
       p.total_changes AS pr_lines,
       c.total_changes::BIGINT AS commit_lines,
       commit_lines - pr_lines AS line_difference
FROM current_pull_requests p LEFT JOIN current_commits c ON c.commit_sha = p.merge_commit_sha
WHERE p.is_merged
