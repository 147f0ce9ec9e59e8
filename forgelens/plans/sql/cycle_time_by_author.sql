-- uses: pr_merge_times
-- Monthly merge time and discussion per developer.
SELECT date_month, author_login,
       avg(time_to_merge_hours) AS avg_time_to_merge_hours,
       avg_time_to_merge_hours / 24 AS avg_time_to_merge_days,
       count(DISTINCT pr_id) AS num_prs,
       sum(comment_count)::BIGINT AS num_comments,
       sum(review_comment_count)::BIGINT AS num_review_comments,
       num_comments + num_review_comments AS num_all_comments,
       sum(commit_count)::BIGINT AS num_commits,
       num_all_comments / nullif(num_prs, 0) AS comments_per_pr,
       num_commits / nullif(num_prs, 0) AS commits_per_pr
FROM pr_merge_times
GROUP BY date_month, author_login
