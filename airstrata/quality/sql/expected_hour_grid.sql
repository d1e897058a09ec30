WITH silver AS {{silver}},
grid AS (
    SELECT *, unnest(range(TIMESTAMP '2025-12-02', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS hour_utc
    FROM (SELECT DISTINCT location_id, pollutant FROM silver)
),
delivered AS (SELECT DISTINCT location_id, pollutant, hour_utc, true AS has_rows FROM {{converted_readings}})
SELECT location_id, pollutant, hour_utc, value,
       CASE WHEN value IS NOT NULL THEN 'observed' WHEN has_rows THEN 'rejected' ELSE 'missing'
       END AS hour_status
FROM grid
LEFT JOIN silver USING (location_id, pollutant, hour_utc)
LEFT JOIN delivered USING (location_id, pollutant, hour_utc)
