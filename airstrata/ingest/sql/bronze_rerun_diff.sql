WITH refetched AS (
    SELECT location_id, window_start, min(run_id) AS first_run_id, max(run_id) AS last_run_id
    FROM {{fetches}} WHERE succeeded GROUP BY ALL HAVING count(*) > 1
),
tallies AS (
    SELECT location_id, window_start, sensor_id,
           if(json_type(element, '$.parameter') = 'VARCHAR', element ->> '$.parameter', NULL),
           if(json_type(element, '$.utc') = 'VARCHAR', element ->> '$.utc', NULL),
           if(json_type(element, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(element ->> '$.value' AS DOUBLE), NULL),
           count(*) FILTER (run_id = first_run_id) AS in_first,
           count(*) FILTER (run_id = last_run_id) AS in_last
    FROM {{page_elements}} JOIN refetched USING (location_id, window_start)
    WHERE request_id IN (SELECT request_id FROM {{counted_pages}})
    GROUP BY ALL
)
SELECT location_id, window_start, first_run_id, last_run_id,
       coalesce(sum(least(in_first, in_last)), 0)::BIGINT AS in_both,
       coalesce(sum(in_first), 0)::BIGINT - in_both AS only_first,
       coalesce(sum(in_last), 0)::BIGINT - in_both AS only_last,
       only_first = 0 AND only_last = 0 AS identical
FROM refetched LEFT JOIN tallies USING (location_id, window_start)
GROUP BY location_id, window_start, first_run_id, last_run_id
