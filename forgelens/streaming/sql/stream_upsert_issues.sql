-- uses: current_issues
-- Current issues with their number of copies.
SELECT issue_id, repo, issue_number, issue_title, issue_state, state_reason, author_id,
       assignee_login, created_at, updated_at, closed_at, comment_count, _extracted_at, copies
FROM current_issues
JOIN (SELECT issue_id, count(*) AS copies FROM issue_documents GROUP BY issue_id) USING (issue_id)
