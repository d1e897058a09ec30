WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS as_of_day
)
SELECT as_of_day, location_id, valid_from, valid_to, station_name, city, region, status, lat, lon,
       len(sensor_ids) AS sensor_count
FROM days JOIN {{station_versions}} ON valid_from <= as_of_day AND as_of_day < coalesce(valid_to, 'infinity')
