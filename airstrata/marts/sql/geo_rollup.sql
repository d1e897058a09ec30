WITH located AS (
    SELECT pollutant, coalesce(region, 'unknown') AS region, coalesce(city, 'unknown') AS city,
           location_id, value
    FROM {{silver}} LEFT JOIN {{latest_listings}} USING (location_id)
)
SELECT pollutant,
       CASE grouping(region, city, location_id) WHEN 0 THEN 'station' WHEN 1 THEN 'city'
            WHEN 3 THEN 'region' ELSE 'total' END AS geo_level,
       region, city, location_id, count(DISTINCT location_id) AS station_count, count(*) AS hour_count,
       avg(value) AS mean_value, max(value) AS max_value
FROM located GROUP BY pollutant, ROLLUP (region, city, location_id)
