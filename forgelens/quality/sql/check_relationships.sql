-- uses: usable_details dim_contributors
-- Landed details whose author the dimension lacks.
SELECT run_id, entity, item_key,
       try_cast(try(body ->> if(entity = 'pulls', '$.user.id', '$.author.id')) AS BIGINT)
           AS author_id
FROM usable_details
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT d.author_id FROM dim_contributors d)
