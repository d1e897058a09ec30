WITH hours AS (
    SELECT location_id, pollutant, date_trunc('month', day_utc)::DATE AS month_start,
           count(*) AS hour_count, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM {{silver}} GROUP BY ALL
),
days AS (
    SELECT location_id, pollutant, date_trunc('month', day_utc)::DATE AS month_start,
           count(*) FILTER (is_valid_day) AS valid_days,
           max(mean_value) FILTER (is_valid_day) AS max_daily_mean
    FROM {{station_daily}} GROUP BY ALL
)
SELECT * FROM hours JOIN days USING (location_id, pollutant, month_start)
