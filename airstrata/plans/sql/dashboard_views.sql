WITH series AS (
    SELECT location_id, pollutant, count(*) AS hour_count, avg(value) AS mean_value,
           max(hour_utc) AS last_hour, arg_max(value, hour_utc) AS last_value
    FROM {{silver}} WHERE day_utc BETWEEN '2025-12-02' AND '2025-12-31' GROUP BY ALL
),
exceedances AS (
    SELECT location_id, pollutant, count(*) AS days
    FROM {{judged_days}} WHERE is_over AND day_utc BETWEEN '2025-12-02' AND '2025-12-31' GROUP BY ALL
)
SELECT location_id, pollutant, station_name, region, hour_count, mean_value, last_hour, last_value,
       coalesce(days, 0) AS days_over
FROM series
LEFT JOIN exceedances USING (location_id, pollutant)
LEFT JOIN {{latest_listings}} USING (location_id)
