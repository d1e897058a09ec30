WITH silver AS (
    SELECT location_id, pollutant, hour_utc, arg_min(value, precedence) AS value
    FROM {{valid_records}} WHERE in_bronze GROUP BY ALL
)
SELECT location_id, pollutant, hour_utc::DATE AS day_utc, count(*) AS hour_count,
       avg(value) AS mean_value, max(value) AS max_value
FROM silver
WHERE (SELECT max(hour_utc) FROM silver) >= (SELECT max(window_end) FROM api_pages) - INTERVAL 3 HOUR
GROUP BY ALL
