-- uses: first_reviews
-- Open pull requests without a first review, numbered per repository from the oldest.
SELECT pr_id, repo, pr_number, author_id, created_at,
       row_number() OVER (PARTITION BY repo ORDER BY created_at, pr_id) AS place
FROM first_reviews
WHERE pr_state = 'open' AND first_review_at IS NULL
