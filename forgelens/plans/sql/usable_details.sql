-- Details that succeeded and are JSON objects.
SELECT * FROM api_details
WHERE entity IN ('pulls', 'commits') AND status = 200 AND try(json_type(body)) = 'OBJECT'
