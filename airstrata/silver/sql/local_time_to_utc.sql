-- Warsaw is one or two hours ahead of UTC; both offsets are tried against the zone's rules.
WITH tried AS (
    SELECT DISTINCT reading_id, location_id, ts_utc, ts_local,
           timezone('Europe/Warsaw', timezone('UTC', ts_local - INTERVAL 1 HOUR)) = ts_local AS fits_winter,
           timezone('Europe/Warsaw', timezone('UTC', ts_local - INTERVAL 2 HOUR)) = ts_local AS fits_summer
    FROM raw_readings
)
SELECT reading_id, location_id,
       CASE WHEN ts_local IS NULL THEN 'missing' WHEN fits_winter AND fits_summer THEN 'ambiguous'
            WHEN fits_winter OR fits_summer THEN 'regular' ELSE 'gap' END AS clock_kind,
       ts_local - to_hours(if(fits_summer, 2, 1)) AS derived_utc,
       coalesce(ts_utc, derived_utc) AS resolved_utc,
       coalesce(timezone('Europe/Warsaw', timezone('UTC', ts_utc)) <> ts_local, false) AS mismatch
FROM tried
