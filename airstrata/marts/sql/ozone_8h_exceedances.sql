SELECT location_id, pollutant, hour_utc::DATE AS day_utc, count(*) AS mean_count,
       max(mean_8h) AS max_8h_mean, round(max(mean_8h), 6) > max(limit_8h) AS exceeded
FROM {{rolling_means}} JOIN pollutant_limits USING (pollutant)
WHERE limit_8h IS NOT NULL AND count_8h >= 6 GROUP BY ALL
