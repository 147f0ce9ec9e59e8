-- uses: current_issues
-- Issue outcomes per repository and label.
SELECT repo, label,
       count(*) AS num_issues,
       count(*) FILTER (issue_state = 'open') AS open_issues,
       count(*) FILTER (issue_state = 'closed') AS closed_issues,
       count(*) FILTER (issue_state = 'closed' AND state_reason = 'completed') AS completed_issues,
       avg(date_diff('hour', created_at, closed_at)) FILTER (issue_state = 'closed')
           AS avg_hours_to_close
FROM current_issues
LEFT JOIN (
    SELECT DISTINCT issue_id, lower(trim(name, ' ')) AS label
    FROM (SELECT issue_id, unnest(doc ->> '$.labels[*].name') AS name FROM current_issues)
    WHERE label != ''
) USING (issue_id)
GROUP BY repo, label
