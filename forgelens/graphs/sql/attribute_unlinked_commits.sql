-- uses: current_commits resolve_identities
-- Commits without an account, with the accounts of the person behind their address.
SELECT c.commit_sha, c.repo, address.person,
       CASE count(account.identity) WHEN 0 THEN 'unknown' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
           AS attribution,
       if(attribution = 'matched', min(replace(account.identity, 'account:', ''))::BIGINT, NULL)
           AS author_id
FROM current_commits c
LEFT JOIN resolve_identities address
    ON address.identity = 'email:' || lower(trim(c.commit_author_email, ' '))
LEFT JOIN resolve_identities account
    ON account.person = address.person AND account.identity LIKE 'account:%'
WHERE c.author_id IS NULL
GROUP BY c.commit_sha, c.repo, address.person
