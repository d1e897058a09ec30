WITH lags AS (
    SELECT DISTINCT reading_id, location_id, date_trunc('month', ts_utc)::DATE AS month_start,
           floor((epoch_us(load_ts) - epoch_us(date_trunc('hour', ts_utc))) / 60e6)::BIGINT - 60 AS minutes
    FROM raw_readings WHERE ts_utc IS NOT NULL
)
SELECT location_id, month_start, count(*) AS reading_count,
       count(*) FILTER (minutes >= 60) AS late_count, late_count / reading_count AS late_share,
       max(minutes) AS max_lag_minutes,
       median(minutes::DOUBLE) FILTER (minutes >= 60) AS median_late_minutes
FROM lags GROUP BY location_id, month_start
