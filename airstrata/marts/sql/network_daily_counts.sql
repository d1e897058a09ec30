WITH deliveries AS (
    SELECT DISTINCT pollutant, day_utc, location_id, sensor_id,
           min(day_utc) OVER (PARTITION BY pollutant, location_id) AS first_day
    FROM {{valid_readings}}
),
days AS (
    SELECT pollutant, day_utc, count(DISTINCT location_id) AS station_count,
           count(DISTINCT sensor_id) AS sensor_count,
           count(DISTINCT location_id) FILTER (first_day = day_utc) AS new_station_count
    FROM deliveries GROUP BY ALL
)
SELECT d.*, count(DISTINCT location_id) AS stations_30d
FROM days d JOIN deliveries r ON r.pollutant = d.pollutant AND r.day_utc BETWEEN d.day_utc - 29 AND d.day_utc
GROUP BY ALL
