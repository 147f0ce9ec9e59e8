-- Every raw pull request row with its fields; doc is null unless contents is a JSON object.
SELECT
    try_cast(doc ->> '$.id' AS BIGINT) AS pr_id,
    try_cast(doc ->> '$.number' AS INTEGER) AS pr_number,
    doc ->> '$.node_id' AS pr_node_id,
    doc ->> '$.title' AS pr_title,
    doc ->> '$.state' AS pr_state,
    try_cast(doc ->> '$.draft' AS BOOLEAN) AS is_draft,
    try_cast(doc ->> '$.locked' AS BOOLEAN) AS is_locked,
    try_cast(doc ->> '$.user.id' AS BIGINT) AS author_id,
    doc ->> '$.user.login' AS author_login,
    doc ->> '$.user.type' AS author_type,
    try_cast(doc ->> '$.created_at' AS TIMESTAMP) AS created_at,
    try_cast(doc ->> '$.updated_at' AS TIMESTAMP) AS updated_at,
    try_cast(doc ->> '$.closed_at' AS TIMESTAMP) AS closed_at,
    try_cast(doc ->> '$.merged_at' AS TIMESTAMP) AS merged_at,
    doc ->> '$.merge_commit_sha' AS merge_commit_sha,
    try_cast(doc ->> '$.merged' AS BOOLEAN) AS is_merged,
    try_cast(doc ->> '$.comments' AS INTEGER) AS comment_count,
    try_cast(doc ->> '$.review_comments' AS INTEGER) AS review_comment_count,
    try_cast(doc ->> '$.commits' AS INTEGER) AS commit_count,
    try_cast(doc ->> '$.additions' AS INTEGER) AS additions,
    try_cast(doc ->> '$.deletions' AS INTEGER) AS deletions,
    try_cast(doc ->> '$.changed_files' AS INTEGER) AS changed_files,
    doc ->> '$.html_url' AS html_url,
    doc ->> '$.base.ref' AS base_branch,
    doc ->> '$.head.ref' AS head_branch,
    doc ->> '$.body' AS body,
    try_cast(doc ->> '$.merged_by.id' AS BIGINT) AS merged_by_id,
    doc, contents, _extracted_at, repo
FROM (
    SELECT *, CASE WHEN try(json_type(contents)) = 'OBJECT' THEN contents END AS doc
    FROM raw_data_pull_requests
)
