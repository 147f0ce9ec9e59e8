-- uses: current_pull_requests
-- The table of current pull requests after the three default loads.
SELECT pr_id, repo, pr_number, pr_title, pr_state, is_draft, is_merged, author_id, created_at,
       updated_at, closed_at, merged_at, comment_count, total_changes, first_load,
       CASE WHEN _extracted_at >= '2024-12-25' THEN 3
            WHEN _extracted_at >= '2024-07-01' THEN 2 ELSE 1 END AS last_load
FROM current_pull_requests
JOIN (
    SELECT pr_id,
           min(CASE WHEN _extracted_at >= '2024-12-25' THEN 3
                    WHEN _extracted_at >= '2024-07-01' THEN 2 ELSE 1 END) AS first_load
    FROM pull_request_documents
    GROUP BY pr_id
) USING (pr_id)
