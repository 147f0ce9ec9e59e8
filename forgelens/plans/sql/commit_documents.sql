-- Every raw commit row with its fields; doc is null unless contents is a JSON object.
SELECT
    doc ->> '$.sha' AS commit_sha,
    doc ->> '$.node_id' AS commit_node_id,
    doc ->> '$.commit.message' AS commit_message,
    try_cast(doc ->> '$.commit.comment_count' AS INTEGER) AS comment_count,
    doc ->> '$.commit.author.name' AS commit_author_name,
    doc ->> '$.commit.author.email' AS commit_author_email,
    try_cast(doc ->> '$.commit.author.date' AS TIMESTAMP) AS commit_author_date,
    try_cast(doc ->> '$.author.id' AS BIGINT) AS github_author_id,
    doc ->> '$.author.login' AS github_author_login,
    doc ->> '$.author.type' AS github_author_type,
    doc ->> '$.commit.committer.name' AS committer_name,
    doc ->> '$.commit.committer.email' AS committer_email,
    try_cast(doc ->> '$.commit.committer.date' AS TIMESTAMP) AS committer_date,
    try_cast(doc ->> '$.committer.id' AS BIGINT) AS github_committer_id,
    doc ->> '$.committer.login' AS github_committer_login,
    doc ->> '$.parents' AS parents,
    doc ->> '$.html_url' AS html_url,
    try_cast(doc ->> '$.stats.additions' AS INTEGER) AS additions,
    try_cast(doc ->> '$.stats.deletions' AS INTEGER) AS deletions,
    try_cast(doc ->> '$.stats.total' AS INTEGER) AS total_changes,
    doc, contents, _extracted_at, repo
FROM (
    SELECT *, CASE WHEN try(json_type(contents)) = 'OBJECT' THEN contents END AS doc
    FROM raw_data_commits
)
