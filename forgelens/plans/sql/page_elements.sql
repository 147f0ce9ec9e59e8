-- The elements of every distinct, successful page that is a JSON array.
SELECT *,
       if(entity = 'commits', item ->> '$.sha', try_cast(item ->> '$.number' AS BIGINT)::VARCHAR)
           AS item_key
FROM (
    SELECT run_id, entity, page, fetched_at,
           (generate_subscripts(items, 1) - 1)::INTEGER AS position,
           nullif(unnest(items)::VARCHAR, 'null') AS item
    FROM (SELECT DISTINCT *, try(json_extract(body, '$[*]')) AS items FROM api_pages)
    WHERE status = 200
)
