WITH late AS (
    SELECT *, hour_utc - to_hours(dense_rank() OVER (PARTITION BY location_id ORDER BY hour_utc)) AS streak
    FROM (SELECT *, date_trunc('hour', ts_utc) AS hour_utc FROM raw_readings)
    WHERE load_ts >= hour_utc + INTERVAL 2 HOUR
)
SELECT location_id, min(hour_utc) AS window_start, max(hour_utc) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT reading_id) AS late_count, max(load_ts) AS last_load_ts
FROM late GROUP BY location_id, streak
