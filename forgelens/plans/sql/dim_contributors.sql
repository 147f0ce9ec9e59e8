-- uses: all_documents
-- Milestones per account, login and account type.
SELECT author_id, author_login,
       CASE WHEN author_type = 'User' THEN 'user' ELSE 'non-user' END AS user_type,
       min(activity_at) AS first_activity_at,
       max(activity_at) AS last_activity_at,
       min(activity_at) FILTER (kind = 'commit') AS first_commit_at,
       min(activity_at) FILTER (kind = 'issue') AS first_issue_at,
       min(activity_at) FILTER (kind = 'pr') AS first_pr_at
FROM all_documents
WHERE author_id IS NOT NULL
GROUP BY author_id, author_login, author_type
