SELECT location_id, pollutant, hour_utc, value, reading_id, load_ts,
       lag(hour_utc) OVER series AS previous_hour, lag(value) OVER series AS previous_value
FROM {{silver}}
WINDOW series AS (PARTITION BY location_id, pollutant ORDER BY hour_utc)
QUALIFY lead(hour_utc) OVER series IS NULL
