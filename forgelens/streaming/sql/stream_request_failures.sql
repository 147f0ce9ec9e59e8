-- Requests and failures in sliding one-hour windows.
SELECT window_start, request_kind, entity,
       count(*) AS requests,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 502) AS bad_gateways,
       count(*) FILTER (status NOT IN (200, 502)) AS other_failures,
       (timeouts + bad_gateways + other_failures) / requests AS failure_rate
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM (
        SELECT DISTINCT *, 'page' AS request_kind FROM api_pages
        UNION ALL BY NAME
        SELECT DISTINCT *, 'detail' AS request_kind FROM api_details
    )
)
GROUP BY window_start, request_kind, entity
