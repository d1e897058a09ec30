SELECT location_id, pollutant, year(day_utc)::INT AS year_utc, count(*) AS hour_count,
       count(*) / (24 * dayofyear(make_date(year_utc, 12, 31))) AS coverage,
       avg(value) AS mean_value, annual_limit, round(avg(value), 6) > annual_limit AS exceeded
FROM {{silver}} JOIN pollutant_limits USING (pollutant)
WHERE annual_limit IS NOT NULL GROUP BY location_id, pollutant, year_utc, annual_limit
