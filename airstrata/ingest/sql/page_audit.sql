WITH good AS (
    SELECT *, max(page) OVER (PARTITION BY run_id, location_id, sensor_id, window_start) AS final_page,
           [e ->> '$.utc' FOR e IN results IF json_type(e, '$.utc') = 'VARCHAR'] AS times
    FROM {{parsed_pages}} WHERE results IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (
        PARTITION BY run_id, location_id, sensor_id, window_start, page
    )
),
counted AS (
    SELECT run_id, location_id, sensor_id, window_start, count(*) AS page_count, max(page) AS last_page,
           greatest(max(page), 0) - count(*) FILTER (page >= 1) AS missing_pages,
           count(*) FILTER (page < final_page AND len(results) < page_limit) AS short_pages,
           sum(len(results))::BIGINT AS records,
           len(flatten(list(times))) - len(list_distinct(flatten(list(times)))) AS repeated_records,
           max(try_cast(document ->> '$.meta.found' AS BIGINT)) FILTER (
               page = final_page AND json_type(document, '$.meta.found') IN ('BIGINT', 'UBIGINT')
           ) AS found
    FROM good GROUP BY run_id, location_id, sensor_id, window_start
)
SELECT *, CASE WHEN missing_pages > 0 OR short_pages > 0 OR found > records - repeated_records
               THEN 'incomplete' WHEN records = 0 THEN 'empty' ELSE 'complete' END AS status
FROM counted
