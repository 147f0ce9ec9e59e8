-- Every raw issue row with its fields; doc is null unless contents is a JSON object.
SELECT
    try_cast(doc ->> '$.id' AS BIGINT) AS issue_id,
    try_cast(doc ->> '$.number' AS INTEGER) AS issue_number,
    doc ->> '$.node_id' AS issue_node_id,
    doc ->> '$.title' AS issue_title,
    doc ->> '$.state' AS issue_state,
    doc ->> '$.state_reason' AS state_reason,
    try_cast(doc ->> '$.locked' AS BOOLEAN) AS is_locked,
    try_cast(doc ->> '$.user.id' AS BIGINT) AS author_id,
    doc ->> '$.user.login' AS author_login,
    doc ->> '$.user.type' AS author_type,
    doc ->> '$.assignee.login' AS assignee_login,
    doc ->> '$.labels' AS labels,
    try_cast(doc ->> '$.created_at' AS TIMESTAMP) AS created_at,
    try_cast(doc ->> '$.updated_at' AS TIMESTAMP) AS updated_at,
    try_cast(doc ->> '$.closed_at' AS TIMESTAMP) AS closed_at,
    try_cast(doc ->> '$.comments' AS INTEGER) AS comment_count,
    doc ->> '$.html_url' AS html_url,
    doc, contents, _extracted_at, repo
FROM (
    SELECT *, CASE WHEN try(json_type(contents)) = 'OBJECT' THEN contents END AS doc
    FROM raw_data_issues
)
