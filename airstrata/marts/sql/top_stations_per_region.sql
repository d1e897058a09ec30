WITH competitors AS (
    SELECT m.*, coalesce(region, 'unknown') AS region
    FROM {{station_monthly}} m LEFT JOIN {{latest_listings}} USING (location_id) WHERE hour_count >= 24
)
SELECT region, pollutant, month_start,
       (row_number() OVER (
           PARTITION BY region, pollutant, month_start ORDER BY round(mean_value, 6) DESC, location_id
       ))::INT AS place,
       location_id, hour_count, mean_value
FROM competitors QUALIFY place <= 3
