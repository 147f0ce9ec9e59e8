-- uses: pull_request_documents
-- Each pull request's successive states.
WITH observations AS (
    SELECT pr_id, updated_at, pr_state, is_draft, is_merged,
           (pr_state, is_draft, is_merged) AS state
    FROM pull_request_documents
    WHERE pr_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pr_id, updated_at ORDER BY _extracted_at DESC NULLS LAST, contents DESC) = 1
), starts AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY pr_id ORDER BY updated_at)
)
SELECT pr_id, (row_number() OVER w)::INTEGER AS version, pr_state, is_draft, is_merged,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY pr_id ORDER BY updated_at)
