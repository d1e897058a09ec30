WITH compared AS (
    SELECT location_id, pollutant, day_utc, region, mean_value,
           count(*) OVER peers AS peer_count, median(mean_value) OVER peers AS peer_median
    FROM {{station_daily}} JOIN {{latest_listings}} USING (location_id)
    WHERE is_valid_day AND region IS NOT NULL
    WINDOW peers AS (PARTITION BY region, pollutant, day_utc)
)
SELECT *, mean_value / peer_median AS ratio
FROM compared WHERE peer_count >= 3 AND peer_median > 0 AND round(ratio, 6) NOT BETWEEN 0.5 AND 2
