WITH signs AS (
    SELECT location_id, load_ts AS silent_since, load_ts + INTERVAL 3 HOUR AS alert_ts,
           lead(load_ts) OVER (PARTITION BY location_id ORDER BY load_ts) AS resumed_ts,
           max(load_ts) OVER () AS present
    FROM (SELECT DISTINCT location_id, load_ts FROM raw_readings)
)
SELECT * EXCLUDE (present),
       (epoch_us(coalesce(resumed_ts, present)) - epoch_us(silent_since)) // 60000000 AS silent_minutes
FROM signs WHERE coalesce(resumed_ts, present) > alert_ts
