WITH cycle AS (
    SELECT pollutant, if(isodow(wall_time) >= 6, 'weekend', 'weekday') AS day_type,
           hour(wall_time)::INT AS local_hour, count(*) AS hour_count, avg(value) AS mean_value
    FROM {{local_silver}} GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY pollutant, day_type ORDER BY round(mean_value, 6) DESC, local_hour
) = 1 AS is_peak
FROM cycle
