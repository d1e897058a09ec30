-- The valid days of pollutants with a daily limit.
SELECT *, year(day_utc)::INT AS year_utc, round(mean_value, 6) > daily_limit AS is_over
FROM {{station_daily}} JOIN pollutant_limits USING (pollutant)
WHERE is_valid_day AND daily_limit IS NOT NULL
