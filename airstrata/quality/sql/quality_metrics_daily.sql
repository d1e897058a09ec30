WITH counted AS (
    SELECT coalesce(ts_utc, load_ts)::DATE AS day_utc, coalesce(r.pollutant, 'unknown') AS pollutant,
           CASE WHEN ts_utc IS NULL THEN 'no_time' WHEN r.pollutant IS NULL THEN 'no_rule'
                WHEN value IS NULL OR isnan(value) THEN 'null_value' WHEN value < 0 THEN 'negative'
                WHEN value > max_plausible THEN 'implausible' WHEN is_kept THEN 'clean'
                ELSE 'duplicate' END AS outcome,
           count(*) AS reading_count
    FROM {{classified_readings}} r GROUP BY ALL
)
SELECT *, reading_count / sum(reading_count) OVER (PARTITION BY day_utc, pollutant) AS share FROM counted
