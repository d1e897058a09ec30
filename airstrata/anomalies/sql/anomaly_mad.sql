WITH medians AS (
    SELECT *, count(*) OVER own_month AS hours, median(value) OVER own_month AS median_value
    FROM {{silver}} WINDOW own_month AS (PARTITION BY location_id, pollutant, date_trunc('month', day_utc))
),
spreads AS (
    SELECT *, median(abs(value - median_value)) OVER own_month AS mad
    FROM medians WINDOW own_month AS (PARTITION BY location_id, pollutant, date_trunc('month', day_utc))
)
SELECT location_id, pollutant, hour_utc, value, median_value, mad,
       0.6745 * (value - median_value) / mad AS score
FROM spreads WHERE hours >= 24 AND mad >= 1e-6 AND round(abs(score), 6) > 3.5
