WITH means AS (
    SELECT pollutant, location_id, count(*) AS hour_count, avg(value) AS mean_value
    FROM {{silver}} GROUP BY ALL HAVING count(*) >= 24
),
sides AS (
    SELECT *, 'dirtiest' AS side,
           row_number() OVER (PARTITION BY pollutant ORDER BY round(mean_value, 6) DESC, location_id) AS place
    FROM means
    UNION ALL
    SELECT *, 'cleanest', row_number() OVER (PARTITION BY pollutant ORDER BY round(mean_value, 6), location_id)
    FROM means
)
SELECT pollutant, side, place::INT AS place, location_id, station_name, hour_count, mean_value
FROM sides LEFT JOIN {{latest_listings}} USING (location_id) WHERE place <= 10
