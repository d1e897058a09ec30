SELECT location_id, pollutant, hour_utc, count(*) AS reading_count,
       avg(value) AS mean_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM {{valid_readings}} WHERE load_ts <= ts_utc + INTERVAL 6 HOUR)
GROUP BY ALL
