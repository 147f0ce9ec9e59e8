-- uses: file_changes
-- The ten most often changed files per repository.
SELECT repo,
       (row_number() OVER (
           PARTITION BY repo ORDER BY commits DESC, lines_changed DESC, filename
       ))::INTEGER AS place,
       filename, commits, lines_changed, authors
FROM (
    SELECT repo, filename, count(DISTINCT commit_sha) AS commits,
           sum(lines)::BIGINT AS lines_changed, count(DISTINCT author_id) AS authors
    FROM file_changes
    GROUP BY ALL
)
QUALIFY place <= 10
