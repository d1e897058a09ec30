-- Of copies that arrive in one batch, the stream keeps the one with the lowest id.
SELECT location_id, sensor_id, ts_utc, load_ts, reading_id,
       if(isnan(r.raw_value), NULL, r.raw_value) AS raw_value
FROM raw_readings r WHERE ts_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, sensor_id, ts_utc, load_ts ORDER BY reading_id) = 1
