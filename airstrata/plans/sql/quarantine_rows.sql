WITH rejected AS (
    SELECT *, coalesce(parameter IN (SELECT parameter FROM unit_rules), false) AS is_known
    FROM {{classified_readings}} WHERE NOT is_kept
)
SELECT reading_id, location_id, parameter, unit, if(isnan(r.raw_value), NULL, r.raw_value) AS raw_value,
       ts_utc, load_ts, copies,
       concat_ws(',',
           if(ts_utc IS NULL, 'no_time', NULL),
           if(NOT is_known, 'unknown_parameter', NULL),
           if(is_known AND pollutant IS NULL, 'unknown_unit', NULL),
           if(r.raw_value IS NULL OR isnan(r.raw_value), 'null_value', NULL),
           if(r.raw_value < 0, 'negative', NULL),
           if(NOT isnan(value) AND value > max_plausible, 'implausible', NULL),
           if(is_valid, 'duplicate', NULL)
       ) AS reasons
FROM rejected r
