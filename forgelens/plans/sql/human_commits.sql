-- uses: fact_commits dim_contributors
-- Facts once per login that their author bears as a person, or once if they have no author.
SELECT f.*, d.author_login, d.user_type
FROM fact_commits f LEFT JOIN dim_contributors d USING (author_id)
WHERE d.user_type = 'user' OR f.author_id IS NULL
