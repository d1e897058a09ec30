SELECT location_id, pollutant, hour_utc + INTERVAL 1 HOUR AS gap_start,
       lead(hour_utc) OVER series AS gap_end,
       date_diff('hour', hour_utc, lead(hour_utc) OVER series) - 1 AS missing_hours,
       value AS value_before, lead(value) OVER series AS value_after
FROM {{silver}}
WINDOW series AS (PARTITION BY location_id, pollutant ORDER BY hour_utc)
QUALIFY missing_hours > 0
