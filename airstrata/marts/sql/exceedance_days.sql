WITH tallied AS (
    SELECT *, sum(is_over::INT) OVER (PARTITION BY location_id, pollutant, year_utc ORDER BY day_utc) AS so_far
    FROM {{judged_days}}
)
SELECT location_id, pollutant, year_utc, count(*) AS valid_days, count(*) FILTER (is_over) AS days_over,
       max(mean_value) AS worst_mean,
       min(day_utc) FILTER (is_over AND so_far = allowed_days + 1) AS breach_day
FROM tallied GROUP BY ALL
