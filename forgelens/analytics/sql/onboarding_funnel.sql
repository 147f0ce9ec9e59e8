-- uses: human_activity
-- People who start with an issue and go on to pull requests.
SELECT repo, count(*) AS reporters, count(first_pr) AS opened_pr,
       count(*) FILTER (merges > 0) AS merged_pr,
       avg(date_diff('hour', first_issue, first_pr)) AS avg_hours_to_first_pr
FROM (
    SELECT repo, author_id,
           min(activity_at) FILTER (kind = 'issue') AS first_issue,
           min(activity_at) FILTER (kind = 'pr') AS first_pr,
           min(activity_at) FILTER (kind != 'issue') AS first_other,
           count(*) FILTER (kind = 'pr' AND (doc ->> '$.merged') = 'true') AS merges
    FROM human_activity
    GROUP BY ALL
)
WHERE first_issue < coalesce(first_other, 'infinity')
GROUP BY repo
