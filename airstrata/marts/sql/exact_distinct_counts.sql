-- What the sketches estimate.
SELECT pollutant, coalesce(month, 'all') AS period, count(DISTINCT day_utc) AS day_count,
       count(DISTINCT location_id) AS station_count, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT (location_id, hour_utc)) AS station_hours
FROM (SELECT *, strftime(ts_utc, '%Y-%m') AS month FROM {{valid_readings}})
GROUP BY pollutant, ROLLUP (month)
