-- uses: fact_commits
-- Distinct commit facts.
SELECT DISTINCT * FROM fact_commits WHERE commit_sha IS NOT NULL
