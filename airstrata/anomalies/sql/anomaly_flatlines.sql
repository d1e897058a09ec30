WITH streaks AS (
    SELECT *, hour_utc - to_hours(
        row_number() OVER (PARTITION BY location_id, pollutant, value ORDER BY hour_utc)
    ) AS streak
    FROM {{silver}}
)
SELECT location_id, pollutant, min(hour_utc) AS first_hour, max(hour_utc) AS last_hour,
       count(*) AS hour_count, value
FROM streaks GROUP BY location_id, pollutant, value, streak HAVING count(*) >= 6
