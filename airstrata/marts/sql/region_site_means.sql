WITH sites AS (
    SELECT pollutant, year(day_utc)::INT AS year_utc, region, site_id,
           count(DISTINCT location_id) AS stations, count(*) AS hours, sum(value) AS total
    FROM {{silver}}
    JOIN {{latest_listings}} USING (location_id)
    JOIN {{station_site_groups}} USING (location_id)
    WHERE region IS NOT NULL GROUP BY ALL
)
SELECT pollutant, year_utc, region, count(*) AS site_count, sum(stations)::BIGINT AS station_count,
       sum(hours)::BIGINT AS hour_count, sum(total) / sum(hours) AS hourly_mean,
       avg(total / hours) AS site_mean
FROM sites GROUP BY ALL
