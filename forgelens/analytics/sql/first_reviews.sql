-- uses: current_pull_requests
-- People's pull requests that are no drafts, each with the time of its first review by another.
SELECT pr_id, repo, pr_number, pr_state, author_id, created_at, (
    SELECT min(submitted_at)
    FROM pull_request_reviews review
    WHERE review.pr_id = pr.pr_id AND reviewer_type = 'User' AND reviewer_id IS NOT NULL
      AND reviewer_id IS DISTINCT FROM author_id AND submitted_at >= created_at
) AS first_review_at
FROM current_pull_requests pr
WHERE NOT is_draft AND author_type = 'User' AND created_at IS NOT NULL
