WITH seasons AS (
    SELECT coalesce(region, 'unknown') AS region, pollutant,
           if(month(wall_time) IN (12, 1, 2), value, NULL) AS winter,
           if(month(wall_time) IN (6, 7, 8), value, NULL) AS summer
    FROM {{local_silver}} LEFT JOIN {{latest_listings}} USING (location_id)
)
SELECT region, pollutant, count(winter) AS winter_hours, count(summer) AS summer_hours,
       avg(winter) AS winter_mean, avg(summer) AS summer_mean,
       avg(winter) / nullif(avg(summer), 0) AS winter_ratio
FROM seasons WHERE coalesce(winter, summer) IS NOT NULL GROUP BY ALL
