WITH grid AS (
    SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month_start
    FROM (SELECT DISTINCT location_id, pollutant FROM {{silver}})
)
SELECT location_id, pollutant, month_start, 24 * day(last_day(month_start)) AS expected_hours,
       coalesce(hour_count, 0) AS observed_hours, observed_hours / expected_hours AS completeness
FROM grid LEFT JOIN {{station_monthly}} USING (location_id, pollutant, month_start)
