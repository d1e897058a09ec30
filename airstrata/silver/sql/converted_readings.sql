-- Every raw row with its pollutant, its value in the common unit, and whether it is valid.
SELECT r.*, u.pollutant, u.max_plausible, r.raw_value * u.factor AS value,
       date_trunc('hour', r.ts_utc) AS hour_utc, r.ts_utc::DATE AS day_utc,
       coalesce(r.ts_utc IS NOT NULL AND NOT isnan(r.raw_value)
                AND r.raw_value * u.factor BETWEEN 0 AND u.max_plausible, false) AS is_valid
FROM raw_readings r
LEFT JOIN unit_rules u ON r.parameter = u.parameter AND r.unit = u.unit
