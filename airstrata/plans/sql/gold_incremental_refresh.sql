SELECT location_id, pollutant, day_utc, hour_count, mean_value, max_value, refreshed
FROM {{station_daily}}
JOIN (
    SELECT location_id, pollutant, day_utc, max(load_ts) >= TIMESTAMP '2025-10-27 12:00:00' AS refreshed
    FROM {{valid_readings}} GROUP BY ALL
) USING (location_id, pollutant, day_utc)
