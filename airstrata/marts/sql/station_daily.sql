SELECT location_id, pollutant, day_utc, count(*) AS hour_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(*) >= 18 AS is_valid_day
FROM {{silver}} GROUP BY ALL
