SELECT pollutant, date_trunc('month', day_utc)::DATE AS month_start, count(*) AS hour_count,
       min(value) AS min_value, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.98) AS p98, max(value) AS max_value
FROM {{silver}} GROUP BY ALL
