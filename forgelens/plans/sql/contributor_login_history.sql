-- uses: all_documents
-- Accounts with several logins, and logins with several accounts.
SELECT author_id, author_login,
       min(_extracted_at) AS first_seen_at,
       max(_extracted_at) AS last_seen_at,
       row_number() OVER (
           PARTITION BY author_id ORDER BY max(_extracted_at) DESC NULLS LAST, author_login DESC
       ) = 1 AS is_current,
       count(*) OVER (PARTITION BY author_id) AS account_logins,
       count(*) OVER (PARTITION BY author_login) AS login_accounts
FROM all_documents
WHERE author_id IS NOT NULL AND author_login IS NOT NULL
GROUP BY author_id, author_login
QUALIFY account_logins > 1 OR login_accounts > 1
