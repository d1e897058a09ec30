SELECT date_trunc('hour', load_ts) AS load_hour, pollutant, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (load_ts >= hour_utc + INTERVAL 2 HOUR) AS late_count
FROM {{converted_readings}} GROUP BY ALL
