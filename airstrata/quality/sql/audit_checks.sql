WITH readings AS {{converted_readings}},
results(check_name, column_name, severity, failed_rows) AS (
    SELECT 'not_null', 'parameter', 'warn', count(*) - count(parameter) FROM readings
    UNION ALL SELECT 'not_null', 'unit', 'warn', count(*) - count(unit) FROM readings
    UNION ALL SELECT 'not_null', 'raw_value', 'warn', count(*) - count(raw_value) FROM readings
    UNION ALL SELECT 'not_null', 'ts_utc', 'warn', count(*) - count(ts_utc) FROM readings
    UNION ALL SELECT 'accepted_values', 'parameter', 'warn', count(parameter)
        FROM readings ANTI JOIN unit_rules USING (parameter)
    UNION ALL SELECT 'accepted_range', 'raw_value', 'warn', count(*)
        FROM readings WHERE isnan(value) OR value NOT BETWEEN 0 AND max_plausible
    UNION ALL SELECT 'unique', 'key', 'error', count(*) - count(DISTINCT (location_id, pollutant, hour_utc))
        FROM readings WHERE pollutant IS NOT NULL AND ts_utc IS NOT NULL
    UNION ALL SELECT 'freshness', 'ts_utc', 'error', if(count(*) = 0, 1, 0)
        FROM readings WHERE ts_utc >= TIMESTAMP '2025-12-31 21:00:00'
)
SELECT *, CASE WHEN failed_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results
