WITH regions AS (
    SELECT pollutant, year(day_utc)::INT AS year_utc, region, count(DISTINCT location_id) AS station_count,
           count(*) AS hour_count, avg(value) AS mean_value
    FROM {{silver}} JOIN {{latest_listings}} USING (location_id) WHERE region IS NOT NULL GROUP BY ALL
)
SELECT *,
       (rank() OVER (league ORDER BY round(mean_value, 6) DESC))::INT AS dirtiest_rank,
       (rank() OVER (league ORDER BY round(mean_value, 6)))::INT AS cleanest_rank
FROM regions WINDOW league AS (PARTITION BY pollutant, year_utc)
