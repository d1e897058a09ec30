-- The last request for each page of a fetch, and whether the whole fetch succeeded.
SELECT *, bool_and(results IS NOT NULL) OVER (PARTITION BY run_id, location_id, window_start) AS succeeded
FROM (
    SELECT * FROM {{parsed_pages}}
    QUALIFY request_id = max(request_id) OVER (
        PARTITION BY run_id, location_id, window_start, sensor_id, page
    )
)
