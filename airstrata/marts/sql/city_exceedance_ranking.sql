WITH places AS (
    SELECT location_id, lower(trim(region, ' ')) AS region, lower(trim(city, ' ')) AS city
    FROM {{latest_listings}}
),
cities AS (
    SELECT pollutant, year_utc, region, city, count(DISTINCT location_id) AS station_count,
           count(DISTINCT day_utc) FILTER (is_over) AS days_over
    FROM {{judged_days}} JOIN places USING (location_id) WHERE region <> '' AND city <> '' GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY pollutant, year_utc ORDER BY days_over DESC))::INT AS city_rank
FROM cities
