SELECT pollutant, year_utc, location_id, days_over,
       (rank() OVER league)::INT AS station_rank, (dense_rank() OVER league)::INT AS dense_station_rank,
       (ntile(4) OVER (PARTITION BY pollutant, year_utc ORDER BY days_over DESC, location_id))::INT AS quartile
FROM {{exceedance_days}} WINDOW league AS (PARTITION BY pollutant, year_utc ORDER BY days_over DESC)
