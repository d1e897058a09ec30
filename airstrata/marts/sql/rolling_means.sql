SELECT location_id, pollutant, hour_utc, value,
       count(*) OVER (series RANGE INTERVAL 7 HOUR PRECEDING) AS count_8h,
       avg(value) OVER (series RANGE INTERVAL 7 HOUR PRECEDING) AS mean_8h,
       count(*) OVER (series RANGE INTERVAL 23 HOUR PRECEDING) AS count_24h,
       avg(value) OVER (series RANGE INTERVAL 23 HOUR PRECEDING) AS mean_24h
FROM {{silver}} WINDOW series AS (PARTITION BY location_id, pollutant ORDER BY hour_utc)
