WITH over_limit AS (
    SELECT *, day_utc - (row_number() OVER (PARTITION BY location_id, pollutant ORDER BY day_utc))::INT AS streak
    FROM {{judged_days}} WHERE is_over
)
SELECT location_id, pollutant, min(day_utc) AS first_day, max(day_utc) AS last_day, count(*) AS day_count,
       avg(d.mean_value) AS mean_value, max(d.mean_value) AS peak_mean,
       first(day_utc ORDER BY round(d.mean_value, 6) DESC, day_utc) AS peak_day
FROM over_limit d GROUP BY location_id, pollutant, streak
