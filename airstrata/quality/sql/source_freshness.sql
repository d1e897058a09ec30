WITH seen AS (
    SELECT location_id, max(hour_utc) AS newest_hour, max(load_ts) AS last_load_ts
    FROM {{valid_readings}} WHERE load_ts < '2026-01-01' AND ts_utc < '2026-01-01' GROUP BY location_id
)
SELECT *, date_diff('hour', newest_hour, TIMESTAMP '2026-01-01') AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'never' WHEN age_hours <= 3 THEN 'pass'
            WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT location_id FROM raw_readings UNION SELECT location_id FROM station_snapshots)
LEFT JOIN seen USING (location_id)
