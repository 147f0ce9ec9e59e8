-- uses: current_commits
-- One row per named file entry of a commit that is no merge.
SELECT repo, commit_sha, author_id, author_type, commit_author_date,
       entry ->> '$.filename' AS filename,
       coalesce(try_cast(entry ->> '$.additions' AS INTEGER), 0)::BIGINT
           + coalesce(try_cast(entry ->> '$.deletions' AS INTEGER), 0) AS lines
FROM (SELECT *, unnest(json_extract(doc, '$.files[*]')) AS entry FROM current_commits)
WHERE NOT is_merge AND filename IS NOT NULL
