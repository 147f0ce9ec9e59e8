-- uses: current_pull_requests current_issues
-- Issues with the merged pull requests that say they close them.
SELECT i.issue_id, i.repo,
       count(DISTINCT p.pr_id) AS fixing_prs,
       first(p.pr_id ORDER BY p.merged_at, p.pr_id) AS first_pr_id,
       date_diff('hour', i.created_at, min(p.merged_at)) AS lead_hours
FROM current_issues i
JOIN (
    SELECT pr_id, repo, merged_at, unnest(regexp_extract_all(
        body, '(?i)\b(close|closes|closed|fix|fixes|fixed|resolve|resolves|resolved) +#([0-9]+)', 2
    )) AS digits
    FROM current_pull_requests
    WHERE is_merged AND merged_at IS NOT NULL
) p ON p.repo = i.repo AND try_cast(p.digits AS INTEGER) = i.issue_number
GROUP BY i.issue_id, i.repo, i.created_at
