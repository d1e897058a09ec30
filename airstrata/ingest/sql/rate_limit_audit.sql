WITH minutes AS (
    SELECT client_id, date_trunc('minute', load_ts) AS minute_utc, count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (http_status = 429) AS rejected
    FROM api_pages GROUP BY ALL
)
SELECT client_id, date_trunc('hour', minute_utc) AS hour_utc, sum(requests)::BIGINT AS request_count,
       sum(rejected)::BIGINT AS rejected_count, max(requests) AS peak_minute_count,
       count(*) FILTER (requests > 60) AS minutes_over, sum(requests) > 2000 AS hour_over
FROM minutes GROUP BY ALL
