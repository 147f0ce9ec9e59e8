-- uses: current_pull_requests
-- The verdicts of other people that stood when each pull request was merged.
WITH verdicts AS (
    SELECT pr_id, reviewer_id,
           last(state ORDER BY submitted_at, review_id)
               FILTER (state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED')) AS verdict
    FROM pull_request_reviews JOIN current_pull_requests USING (pr_id)
    WHERE reviewer_type = 'User' AND reviewer_id IS NOT NULL
      AND reviewer_id IS DISTINCT FROM author_id AND submitted_at <= merged_at
    GROUP BY ALL
)
SELECT pr_id, repo, count(reviewer_id) AS reviewers,
       count(*) FILTER (verdict = 'APPROVED') AS approvals,
       count(*) FILTER (verdict = 'CHANGES_REQUESTED') AS objections,
       CASE WHEN objections > 0 THEN 'overruled' WHEN approvals > 0 THEN 'approved'
            WHEN reviewers > 0 THEN 'no_verdict' ELSE 'unreviewed' END AS outcome,
       merged_by_id = author_id AS self_merged
FROM current_pull_requests LEFT JOIN verdicts USING (pr_id)
WHERE is_merged AND merged_at IS NOT NULL
GROUP BY pr_id, repo, self_merged
