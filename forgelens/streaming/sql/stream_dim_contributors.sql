-- uses: dim_contributors
-- The streamed dimension equals the one built at once.
SELECT * FROM dim_contributors
