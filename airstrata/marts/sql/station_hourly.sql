WITH counted AS (
    SELECT * FROM {{valid_readings}}
    QUALIFY row_number() OVER (
        PARTITION BY location_id, sensor_id, pollutant, ts_utc ORDER BY load_ts DESC, reading_id DESC
    ) = 1
)
SELECT location_id, pollutant, hour_utc, count(*) AS reading_count,
       count(DISTINCT sensor_id) AS sensor_count,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM counted GROUP BY ALL
