-- The 24 means by local hour of each station that has them all.
SELECT location_id, list(mean ORDER BY local_hour) AS curve
FROM (
    SELECT location_id, hour(wall_time) AS local_hour, avg(value) AS mean
    FROM {{local_silver}} WHERE pollutant = 'no2' GROUP BY ALL
)
GROUP BY location_id HAVING count(*) = 24 ORDER BY location_id
