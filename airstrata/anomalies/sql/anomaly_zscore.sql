WITH baselines AS (
    SELECT location_id, pollutant, hour_utc, value, count(*) OVER week AS baseline_count,
           avg(value) OVER week AS baseline_mean, stddev_samp(value) OVER week AS baseline_sd
    FROM {{silver}}
    WINDOW week AS (
        PARTITION BY location_id, pollutant ORDER BY hour_utc
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT *, (value - baseline_mean) / baseline_sd AS score
FROM baselines WHERE baseline_count >= 24 AND baseline_sd >= 0.1 AND round(abs(score), 6) > 4
