-- uses: stg_commits
-- Daily commit totals per repository.
SELECT repo, committer_date::DATE AS commit_day, count(*) AS commits,
       sum(size)::BIGINT AS lines_touched,
       count(*) FILTER (arrival > committer_date + INTERVAL 168 HOUR) AS late_commits
FROM (
    SELECT repo, committer_date, max(total_changes) AS size, min(_extracted_at) AS arrival
    FROM stg_commits
    WHERE commit_sha IS NOT NULL AND committer_date IS NOT NULL
    GROUP BY repo, commit_sha, committer_date
)
GROUP BY ALL
