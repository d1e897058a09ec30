SELECT location_id, pollutant, hour_utc, arg_min(value, precedence) AS merged_value,
       arg_min(value, precedence) FILTER (in_bronze) AS rebuilt_value,
       CASE WHEN rebuilt_value IS NULL THEN 'withdrawn' WHEN rebuilt_value = merged_value THEN 'same'
            ELSE 'changed' END AS status
FROM {{valid_records}} GROUP BY location_id, pollutant, hour_utc
